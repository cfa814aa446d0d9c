-- Missing, malformed and repeated tensors of every checkpoint.
WITH expected(kind, name) AS (
  VALUES
    ('model', 'pose_mlp.0.weight'),
    ('model', 'pose_mlp.0.bias'),
    ('model', 'pose_mlp.2.weight'),
    ('model', 'pose_mlp.2.bias'),
    ('optimizer', 'exp_avg.pose_mlp.0.weight'),
    ('optimizer', 'exp_avg.pose_mlp.0.bias'),
    ('optimizer', 'exp_avg.pose_mlp.2.weight'),
    ('optimizer', 'exp_avg.pose_mlp.2.bias'),
    ('optimizer', 'exp_avg_sq.pose_mlp.0.weight'),
    ('optimizer', 'exp_avg_sq.pose_mlp.0.bias'),
    ('optimizer', 'exp_avg_sq.pose_mlp.2.weight'),
    ('optimizer', 'exp_avg_sq.pose_mlp.2.bias')
),
tensors AS (
  SELECT run_id, epoch, kind, name, any_value(shape) AS shape, any_value("values") AS vals,
    count(*) AS copies, max(loss) AS loss, max(step) AS step
  FROM model_tensors GROUP BY run_id, epoch, kind, name
),
tensor_checks AS (
  SELECT t.*, len(vals) = list_aggregate(shape, 'product') AS good_length,
    e.name IS NOT NULL AS is_expected
  FROM tensors t LEFT JOIN expected e ON t.kind = e.kind AND t.name = e.name
),
integrity AS (
  SELECT run_id, epoch, count(*) AS tensors,
    12 - count(*) FILTER (WHERE is_expected) AS missing,
    count(*) FILTER (WHERE NOT good_length) AS bad_length,
    sum(copies) - count(*) AS repeated,
    count(*) FILTER (WHERE is_expected AND good_length) = 12 AS complete,
    max(loss) AS loss, max(step) AS step
  FROM tensor_checks GROUP BY run_id, epoch
),
latest AS (
  SELECT run_id, max(epoch) AS checkpoint_epoch, arg_max(loss, epoch) AS loss, arg_max(step, epoch) AS step
  FROM integrity WHERE complete GROUP BY run_id
)
SELECT run_id, epoch, tensors, missing, bad_length, repeated, complete FROM integrity
