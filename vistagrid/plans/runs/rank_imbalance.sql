-- Per run and epoch: busiest rank and the ratio of the most to the least busy rank.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, epoch, rank, step ORDER BY logged_at DESC) AS rn
    FROM train_steps) WHERE rn = 1
),
busy AS (SELECT run_id, epoch, rank, coalesce(sum(step_time_sec), 0.0) AS busy FROM kept GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY busy DESC, rank) AS r FROM busy
)
SELECT run_id, epoch, count(*)::INT AS ranks, min(rank) FILTER (WHERE r = 1) AS slowest_rank,
  max(busy) AS max_busy, min(busy) AS min_busy,
  CASE WHEN min(busy) <> 0 THEN max(busy) / min(busy) END AS imbalance
FROM ranked GROUP BY run_id, epoch
