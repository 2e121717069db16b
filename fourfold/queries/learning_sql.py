"""DuckDB reference SQL for the learning queries. Fixed-count training loops are unrolled."""


def sync_steps(count: int, rate: str) -> str:
    """Build CTEs w1 to w`count` (trial, feature, weight), one per synchronous SGD step.

    Requires a w0 CTE containing every training feature. One epoch takes `count` steps with
    a per-worker batch size of b. `rate` is a SQL expression that may reference b and trial.
    """
    step_ctes = ",".join(f"""
        w{k + 1} AS MATERIALIZED (
            SELECT trial, feature, weight + coalesce(delta, 0) AS weight
            FROM w{k} LEFT JOIN (
                SELECT trial, feature, sum({rate} * label * x / (1 + exp(label * z))) AS delta
                FROM (
                    SELECT *, sum(weight * x) OVER (PARTITION BY trial, worker, read_no) AS z
                    FROM reads JOIN w{k} USING (feature) WHERE read_no // b = {k}
                ) GROUP BY trial, feature
            ) USING (trial, feature)
        )""" for k in range(count))
    return f"""
    queued AS (
        SELECT example_id, shard // 5 AS worker,
               row_number() OVER (PARTITION BY shard // 5 ORDER BY shard, example_id) - 1 AS seq
        FROM valid WHERE shard BETWEEN 0 AND 21
    ), workers AS (
        SELECT worker, count(*) AS size, ceil(max(count(*)) OVER () / {count})::BIGINT AS b
        FROM queued GROUP BY worker
    ), reads AS MATERIALIZED (
        SELECT r.worker, read_no, b, label, feature, x
        FROM (SELECT *, unnest(range({count} * b)) AS read_no FROM workers) r
        JOIN queued q ON q.worker = r.worker AND seq = read_no % size JOIN entries USING (example_id)
    ), {step_ctes}"""


def replay_curve_sql(every: int) -> str:
    return f"""
    WITH {EXAMPLES}, {UPDATES},
    points AS (
        SELECT iteration, if(iteration % 100000 = 0, 'full', 'small') AS kind,
               row_number() OVER (PARTITION BY iteration % 100000 = 0 ORDER BY iteration) - 1 AS k
        FROM (SELECT unnest(generate_series(min(iteration), max(iteration))) AS iteration FROM updates)
        WHERE iteration % {every} = 0
    ), changes AS (
        SELECT p.iteration, feature, sum(delta) AS delta
        FROM points p JOIN updates u ON u.iteration <= p.iteration GROUP BY ALL
    ), {CURVE_OF_POINTS}"""


STATUS = """
CASE WHEN feat_index IS NULL OR feat_value IS NULL THEN 'null_list'
     WHEN len(feat_index) <> len(feat_value) THEN 'unequal_lists'
     WHEN len(list_filter(feat_index, lambda i: i BETWEEN 0 AND 33762577)) < len(feat_index)
         THEN 'bad_index'
     WHEN len(list_filter(feat_value, lambda v: isfinite(v))) < len(feat_value) THEN 'bad_value'
     WHEN label IN (-1, 1) THEN 'valid' ELSE 'bad_label' END"""

LOSS = "greatest(-label * z, 0) + ln(1 + exp(-abs(z)))"

STORED = """
stored AS (SELECT feature, if(isfinite(weight), weight::DOUBLE, 1) AS weight FROM model_weights)"""

EXAMPLES = f"""
{STORED},
checked AS MATERIALIZED (SELECT *, {STATUS} AS status FROM sparse_examples),
valid AS (SELECT * FROM checked WHERE status = 'valid'),
sound_entries AS (
    SELECT example_id, shard, label, status, unnest(feat_index) AS feature,
           unnest(feat_value)::DOUBLE AS x
    FROM checked WHERE status IN ('valid', 'bad_label')
),
entries AS MATERIALIZED (SELECT * FROM sound_entries WHERE status = 'valid'),
training_features AS (SELECT DISTINCT feature FROM entries WHERE shard BETWEEN 0 AND 21),
scored AS (
    SELECT checked.*, coalesce(total, 0) AS z
    FROM checked LEFT JOIN (
        SELECT example_id, sum(coalesce(weight, 1) * x) AS total
        FROM sound_entries LEFT JOIN stored USING (feature) GROUP BY example_id
    ) USING (example_id) WHERE status IN ('valid', 'bad_label')
),
margins AS (SELECT * FROM scored WHERE status = 'valid')"""

UPDATES = """
updates AS (
    SELECT DISTINCT update_id, iteration, worker, feature, delta::DOUBLE AS delta FROM weight_updates
    WHERE feature BETWEEN 0 AND 33762577 AND isfinite(delta)
)"""

# Requires CTEs `points` (iteration, kind, k: index within kind) and `changes` (deltas to the stored model).
CURVE_OF_POINTS = """
holdout AS (
    SELECT example_id, label, row_number() OVER (ORDER BY example_id) - 1 AS seq
    FROM valid WHERE shard = 22
), evaluated AS (
    SELECT iteration, kind, (SELECT count(*) FROM holdout) AS size,
           unnest(if(kind = 'full', range((SELECT count(*) FROM holdout)),
                     range(10000 * k, 10000 * (k + 1)))) AS read_no
    FROM points
), tallies AS (
    SELECT iteration, kind, example_id, label, count(*) AS times
    FROM evaluated JOIN holdout ON seq = read_no % nullif(size, 0) GROUP BY ALL
), judged AS (
    SELECT iteration, kind, example_id, t.label, times,
           coalesce(sum((coalesce(weight, 1) + coalesce(delta, 0)) * x), 0) AS z
    FROM tallies t LEFT JOIN entries USING (example_id) LEFT JOIN stored USING (feature)
    LEFT JOIN changes USING (iteration, feature) GROUP BY ALL
)
SELECT iteration, kind, sum(times)::BIGINT AS n,
       sum(if(sign(z) <> label, times, 0))::BIGINT AS n_errors, 100 * n_errors / n AS error_pct
FROM judged GROUP BY iteration, kind"""

VALIDATE_EXAMPLES = f"SELECT example_id, shard, {STATUS} AS status FROM sparse_examples"

SPLIT_SHARDS = f"""
WITH {EXAMPLES}, assigned AS (
    SELECT *, CASE WHEN shard BETWEEN 0 AND 21 THEN (shard // 5)::INT END AS worker,
           CASE WHEN worker IS NOT NULL THEN 'train' WHEN shard = 22 THEN 'holdout'
                ELSE 'unused' END AS split
    FROM valid
)
SELECT example_id, split, worker,
       CASE WHEN split <> 'unused'
            THEN row_number() OVER (PARTITION BY split, worker ORDER BY shard, example_id) - 1 END AS seq
FROM assigned
"""

FEATURE_PROFILE = f"""
WITH {EXAMPLES}
SELECT feature, count(DISTINCT example_id) FILTER (shard < 22) AS n_train,
       count(DISTINCT example_id) FILTER (shard < 22 AND label = 1) AS n_train_positive,
       count(DISTINCT example_id) FILTER (shard = 22) AS n_holdout,
       feature IN (SELECT feature FROM model_weights WHERE isfinite(weight)) AS has_weight
FROM entries WHERE shard BETWEEN 0 AND 22 GROUP BY feature
"""

SCORE_EXAMPLES = f"""
WITH {EXAMPLES}
SELECT example_id, z AS margin, sign(z)::BIGINT AS prediction,
       CASE WHEN status = 'valid' THEN sign(z) <> label END AS is_error
FROM scored
"""

LOGISTIC_UPDATES = f"""
WITH {EXAMPLES}
SELECT example_id, feature,
       if(m.label * z > 700, 0, 0.01 * m.label * sum(x) / (1 + exp(m.label * z))) AS delta
FROM entries JOIN margins m USING (example_id) WHERE m.shard BETWEEN 0 AND 21
GROUP BY example_id, feature, m.label, z
"""

ERROR_BY_SHARD = f"""
WITH {EXAMPLES}
SELECT shard, count(*) AS n, count(*) FILTER (z > 0 AND label = -1) AS n_false_positive,
       count(*) FILTER (z < 0 AND label = 1) AS n_false_negative,
       count(*) FILTER (z = 0) AS n_undecided,
       100 * (n_false_positive + n_false_negative + n_undecided) / n AS error_pct,
       avg({LOSS}) AS log_loss
FROM margins GROUP BY shard
"""

HOLDOUT_AUC = f"""
WITH {EXAMPLES}, ranked AS (
    SELECT label, rank() OVER (ORDER BY round(z, 9))
                  + (count(*) OVER (PARTITION BY round(z, 9)) - 1) / 2 AS midrank
    FROM margins WHERE shard = 22
)
SELECT count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = -1) AS n_negative,
       (sum(midrank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
"""

HOLDOUT_CALIBRATION = f"""
WITH {EXAMPLES}, bins AS (
    SELECT least(floor(10 * p), 9)::INT AS bin, count(*) AS n,
           count(*) FILTER (label = 1) AS n_positive, avg(p) AS mean_probability
    FROM (SELECT label, 1 / (1 + exp(-z)) AS p FROM margins WHERE shard = 22) GROUP BY bin
)
SELECT *, sum(n_positive) OVER upward / sum(n) OVER upward AS precision_from,
       sum(n_positive) OVER upward / nullif(sum(n_positive) OVER (), 0) AS recall_from
FROM bins WINDOW upward AS (ORDER BY bin DESC)
"""

SUM_WEIGHT_UPDATES = f"""
WITH {UPDATES}
SELECT iteration, feature, sum(delta) AS delta, count(*) AS n_updates,
       count(DISTINCT worker) AS n_workers
FROM updates GROUP BY iteration, feature
"""

APPLY_WEIGHT_UPDATES = f"""
WITH {STORED}, {UPDATES}
SELECT feature, coalesce(any_value(stored.weight), 1) + coalesce(sum(delta), 0) AS weight,
       count(delta) AS n_updates
FROM stored FULL JOIN updates USING (feature) GROUP BY feature
"""

REPLAY_LEARNING_CURVE = replay_curve_sql(every=100)

SYNC_SGD_WARM_START = f"""
WITH {EXAMPLES},
w0 AS (
    SELECT 1 AS trial, feature, coalesce(stored.weight, 1) AS weight
    FROM stored FULL JOIN training_features USING (feature)
), {sync_steps(10, "least(0.01, 0.2 / b)")}
SELECT feature, weight FROM w10
"""

SWEEP_RATE = "[0.01, 0.1, 1, 3][trial]::DOUBLE"

LEARNING_RATE_SWEEP = f"""
WITH {EXAMPLES},
w0 AS (SELECT unnest([1, 2, 3, 4]) AS trial, feature, 1::DOUBLE AS weight FROM training_features),
{sync_steps(10, f"{SWEEP_RATE} / (5 * b)")},
judged AS (
    SELECT trial, example_id, h.label, coalesce(sum(coalesce(weight, 1) * x), 0) AS z
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS trial FROM valid WHERE shard = 22) h
    LEFT JOIN entries USING (example_id) LEFT JOIN w10 USING (trial, feature) GROUP BY ALL
)
SELECT trial, {SWEEP_RATE} AS rate, 100 * avg((sign(z) <> label)::INT) AS error_pct,
       avg({LOSS}) AS log_loss, row_number() OVER (ORDER BY log_loss, trial) = 1 AS is_best
FROM judged GROUP BY trial
"""

FOLD_STEPS = ",".join(f"""
    w{k + 1} AS MATERIALIZED (
        SELECT fold, feature, weight + coalesce(delta, 0) AS weight
        FROM w{k} LEFT JOIN (
            SELECT fold, feature, sum(2 / m * label * x / (1 + exp(label * z))) AS delta
            FROM (
                SELECT *, sum(weight * x) OVER (PARTITION BY fold, example_id) AS z
                FROM entries JOIN w{k} USING (feature) JOIN folds USING (fold)
                WHERE shard BETWEEN 0 AND 21 AND shard // 5 <> fold
            ) GROUP BY fold, feature
        ) USING (fold, feature)
    )""" for k in range(10))

CROSS_VALIDATED_ERROR = f"""
WITH {EXAMPLES},
members AS (SELECT example_id, label, (shard // 5)::INT AS fold FROM valid WHERE shard BETWEEN 0 AND 21),
folds AS (SELECT fold, sum(count(*)) OVER () - count(*) AS m FROM members GROUP BY fold),
w0 AS (SELECT unnest([0, 1, 2, 3, 4]) AS fold, feature, 1::DOUBLE AS weight FROM training_features),
{FOLD_STEPS},
judged AS (
    SELECT fold, example_id, members.label, coalesce(sum(weight * x), 0) AS z
    FROM members LEFT JOIN entries USING (example_id) LEFT JOIN w10 USING (fold, feature) GROUP BY ALL
)
SELECT fold, count(*) AS n, count(*) FILTER (sign(z) <> label) AS n_errors, avg({LOSS}) AS log_loss
FROM judged GROUP BY fold
"""
