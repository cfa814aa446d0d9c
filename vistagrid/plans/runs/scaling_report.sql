-- Each experiment's process counts against its 1-process run.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, epoch, rank, step ORDER BY logged_at DESC) AS rn
    FROM train_steps) WHERE rn = 1
),
per_rank AS (SELECT run_id, epoch, rank, coalesce(sum(step_time_sec), 0.0) AS busy FROM kept GROUP BY ALL),
per_epoch AS (
  SELECT k.run_id, k.epoch, sum(n_images) AS images, max(t.epoch_time_sec) AS epoch_time_sec
  FROM kept k JOIN (SELECT run_id, epoch, max(busy) AS epoch_time_sec FROM per_rank GROUP BY ALL) t
    ON k.run_id = t.run_id AND k.epoch = t.epoch
  GROUP BY ALL
),
metrics AS (
  SELECT run_id, epoch, CASE WHEN epoch_time_sec > 0 THEN images / epoch_time_sec ELSE 0.0 END AS throughput
  FROM per_epoch
),
last_epoch AS (SELECT run_id, arg_max(throughput, epoch) AS throughput FROM metrics GROUP BY run_id),
ok AS (
  SELECT b.*, l.throughput FROM bench_runs b JOIN last_epoch l ON b.run_id = l.run_id WHERE b.exit_code = 0
),
kept_runs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment_id, nprocs ORDER BY started_at DESC, run_id DESC) AS r
    FROM ok) WHERE r = 1
),
base AS (SELECT experiment_id, wall_time_sec AS b_wall, throughput AS b_tp FROM kept_runs WHERE nprocs = 1)
SELECT k.experiment_id, k.nprocs, k.run_id, k.wall_time_sec AS wall_time, k.throughput,
  CASE WHEN k.wall_time_sec <> 0 THEN b.b_wall / k.wall_time_sec END AS speedup_time,
  CASE WHEN b.b_tp <> 0 THEN k.throughput / b.b_tp END AS speedup_throughput,
  CASE WHEN b.b_tp <> 0 AND k.nprocs <> 0 THEN k.throughput / b.b_tp / k.nprocs END AS efficiency
FROM kept_runs k LEFT JOIN base b ON k.experiment_id = b.experiment_id
