-- Per run and epoch, from the newest log of every (run, epoch, rank, step).
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, epoch, rank, step ORDER BY logged_at DESC) AS rn
    FROM train_steps) WHERE rn = 1
),
per_rank AS (
  SELECT run_id, epoch, rank, coalesce(sum(step_time_sec), 0.0) AS busy FROM kept GROUP BY ALL
),
per_epoch AS (
  SELECT run_id, epoch, max(world_size) AS world_size, max(batch_size) AS batch_size,
    count(*) AS batches, sum(n_images) AS images,
    coalesce(avg(loss) FILTER (WHERE isfinite(loss)), 0.0) AS avg_loss
  FROM kept GROUP BY ALL
),
t AS (SELECT run_id, epoch, max(busy) AS epoch_time_sec FROM per_rank GROUP BY ALL)
SELECT p.run_id, p.epoch, world_size, batch_size, batches, images, avg_loss, epoch_time_sec,
  CASE WHEN epoch_time_sec > 0 THEN images / epoch_time_sec ELSE 0.0 END AS throughput
FROM per_epoch p JOIN t ON p.run_id = t.run_id AND p.epoch = t.epoch
