"""Reference SQL (DuckDB) stating what the jobs return, for testing them.

Each constant is one self-contained statement over the raw tables registered
as views under their names. They restate each job's meaning directly
(window rows joined to every evaluation hour, ranks by window functions), not
the scalable plans the jobs use, so agreement between the two is evidence of
both. Shared steps are common table expressions composed below.
"""

from __future__ import annotations

from tidemark.config import PRODUCTION_MONTHS, TRAINING_MONTHS

_NUMERIC = ("lag_1h", "lag_24h", "lag_168h", "rolling_mean_3h", "rolling_mean_24h", "temperature_2m", "precipitation", "windspeed_10m", "hour_of_day")
_PROFILED = _NUMERIC + ("trip_count",)


def _months(months) -> str:
    return ", ".join(f"'{m}'" for m in months)


def _month_hours(months) -> str:
    parts = []
    for m in months:
        y, mo = (int(p) for p in m.split("-"))
        ny, nm = (y + 1, 1) if mo == 12 else (y, mo + 1)
        parts.append(
            f"SELECT unnest(generate_series(TIMESTAMP '{y:04d}-{mo:02d}-01 00:00:00', "
            f"TIMESTAMP '{ny:04d}-{nm:02d}-01 00:00:00' - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_ts"
        )
    return " UNION ALL ".join(parts)


def _clean_counts(name: str, months) -> str:
    return f"""{name} AS (
  SELECT pu_location_id AS zone_id, date_trunc('hour', pickup_datetime) AS hour_ts, count(*) AS trip_count
  FROM trips
  WHERE file_month IN ({_months(months)}) AND pickup_datetime IS NOT NULL AND pu_location_id IS NOT NULL AND trip_distance > 0
  GROUP BY 1, 2)"""


def _grid(prefix: str, months, min_total: int = 1) -> str:
    return f"""{_clean_counts(prefix + '_counts', months)},
{prefix}_kept AS (SELECT * FROM {prefix}_counts WHERE strftime(hour_ts, '%Y-%m') IN ({_months(months)})),
{prefix}_zones AS (SELECT DISTINCT zone_id FROM {prefix}_kept),
{prefix}_hours AS ({_month_hours(months)}),
{prefix}_dense AS (
  SELECT z.zone_id, h.hour_ts, coalesce(k.trip_count, 0) AS trip_count
  FROM {prefix}_zones z CROSS JOIN {prefix}_hours h
  LEFT JOIN {prefix}_kept k ON k.zone_id = z.zone_id AND k.hour_ts = h.hour_ts),
{prefix}_grid AS (
  SELECT * FROM {prefix}_dense
  WHERE zone_id IN (SELECT zone_id FROM {prefix}_dense GROUP BY zone_id HAVING sum(trip_count) >= {min_total}))"""


WEATHER_CTE = """wp AS (SELECT DISTINCT * FROM weather_payloads),
wj AS (SELECT fetch_id, source, fetched_at, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.hourly') END AS h FROM wp),
wa AS (
  SELECT fetch_id, source, fetched_at,
         CAST(json_extract(h, '$.time') AS VARCHAR[]) AS t,
         CAST(json_extract(h, '$.temperature_2m') AS DOUBLE[]) AS a,
         CAST(json_extract(h, '$.precipitation') AS DOUBLE[]) AS p,
         CAST(json_extract(h, '$.windspeed_10m') AS DOUBLE[]) AS w
  FROM wj),
wv AS (
  SELECT * FROM wa
  WHERE t IS NOT NULL AND a IS NOT NULL AND p IS NOT NULL AND w IS NOT NULL
    AND len(a) = len(t) AND len(p) = len(t) AND len(w) = len(t)),
wr AS (
  SELECT fetch_id, source, fetched_at, strptime(unnest(t), '%Y-%m-%dT%H:%M') AS hour_ts,
         unnest(a) AS temperature_2m, unnest(p) AS precipitation, unnest(w) AS windspeed_10m
  FROM wv),
weather AS (
  SELECT hour_ts, temperature_2m, precipitation, windspeed_10m, source FROM (
    SELECT *, row_number() OVER (
      PARTITION BY hour_ts
      ORDER BY CASE source WHEN 'archive' THEN 0 WHEN 'forecast' THEN 1 ELSE 2 END, fetched_at DESC, fetch_id DESC) AS rn
    FROM wr)
  WHERE rn = 1)"""


def _lagged(src: str, name: str) -> str:
    part = "PARTITION BY zone_id, strftime(hour_ts, '%Y-%m') ORDER BY hour_ts"
    return f"""{name} AS (
  SELECT zone_id, hour_ts, trip_count,
         CAST(lag(trip_count, 1) OVER ({part}) AS DOUBLE) AS lag_1h,
         CAST(lag(trip_count, 24) OVER ({part}) AS DOUBLE) AS lag_24h,
         CAST(lag(trip_count, 168) OVER ({part}) AS DOUBLE) AS lag_168h,
         avg(trip_count) OVER ({part} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3h,
         avg(trip_count) OVER ({part} ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_mean_24h
  FROM {src})"""


TRAINING_CTE = f"""{WEATHER_CTE},
{_grid('tr', TRAINING_MONTHS)},
{_lagged('tr_grid', 'tr_lagged')},
tr_full AS (
  SELECT l.zone_id, l.hour_ts, l.trip_count,
         CAST(hour(l.hour_ts) AS INTEGER) AS hour_of_day, CAST(isodow(l.hour_ts) - 1 AS INTEGER) AS day_of_week,
         CAST(month(l.hour_ts) AS INTEGER) AS month, CASE WHEN isodow(l.hour_ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         l.lag_1h, l.lag_24h, l.lag_168h, l.rolling_mean_3h, l.rolling_mean_24h,
         w.temperature_2m, w.precipitation, w.windspeed_10m
  FROM tr_lagged l LEFT JOIN weather w ON w.hour_ts = l.hour_ts),
features AS (SELECT * FROM tr_full WHERE lag_168h IS NOT NULL),
split_counts AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE hour_ts >= TIMESTAMP '2023-10-01' AND hour_ts <= TIMESTAMP '2023-10-31') AS n_val
  FROM features),
labelled AS (
  SELECT f.*,
         CASE WHEN (SELECT n_val FROM split_counts) >= 0.05 * (SELECT n FROM split_counts) THEN
                CASE WHEN hour_ts <= TIMESTAMP '2023-07-31' THEN 'train'
                     WHEN hour_ts >= TIMESTAMP '2023-10-01' AND hour_ts <= TIMESTAMP '2023-10-31' THEN 'validation' END
              ELSE CASE WHEN row_number() OVER (ORDER BY hour_ts, zone_id) <= floor((SELECT n FROM split_counts) * 0.8)
                        THEN 'train' ELSE 'validation' END END AS split
  FROM features f),
train AS (SELECT * FROM labelled WHERE split = 'train')"""


def _unpivot(src: str, columns, ts: str) -> str:
    return " UNION ALL ".join(f"SELECT {ts}, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM {src}" for c in columns)


PROFILE_CTE = f"""{TRAINING_CTE},
train_long AS ({_unpivot('train', _PROFILED, 'hour_ts')}),
ranges AS (
  SELECT feature,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM train_long WHERE value IS NOT NULL GROUP BY feature),
edges AS (
  SELECT feature, list_transform(range(0, 21), lambda i: CASE WHEN i = 20 THEN hi ELSE lo + i * ((hi - lo) / 20) END) AS e
  FROM ranges),
hist_counts AS (
  SELECT t.feature, len(list_filter(e.e[2:20], lambda x: x <= t.value)) AS bin, count(*) AS n
  FROM train_long t JOIN edges e USING (feature) WHERE t.value IS NOT NULL GROUP BY 1, 2),
hist AS (
  SELECT e.feature, CAST(b.bin AS INTEGER) AS bin, e.e[b.bin + 1] AS lower, e.e[b.bin + 2] AS upper, coalesce(h.n, 0) AS count
  FROM edges e CROSS JOIN (SELECT unnest(range(0, 20)) AS bin) b
  LEFT JOIN hist_counts h ON h.feature = e.feature AND h.bin = b.bin),
cat_counts AS (SELECT CAST(zone_id AS VARCHAR) AS value, count(*) AS n FROM train GROUP BY 1),
cat_profile AS (
  SELECT 'zone_id' AS feature, value, n / (SELECT sum(n) FROM cat_counts) AS share,
         (SELECT count(value) FROM cat_counts) AS n_distinct,
         coalesce((SELECT sum(n) FROM cat_counts WHERE value IS NULL), 0) AS null_count
  FROM cat_counts),
probs AS (
  SELECT feature, bin, CAST(NULL AS VARCHAR) AS category, count / sum(count) OVER (PARTITION BY feature) AS prob FROM hist
  UNION ALL
  SELECT 'zone_id', CAST(row_number() OVER (ORDER BY coalesce(value, 'null')) - 1 AS INTEGER), coalesce(value, 'null'), share FROM cat_profile),
null_rates AS (
  SELECT feature, (count(*) - count(value)) / count(*) AS null_rate FROM train_long GROUP BY feature
  UNION ALL
  SELECT 'zone_id', (SELECT count(*) FILTER (WHERE zone_id IS NULL) FROM train) / (SELECT count(*) FROM train))"""


STORE_CTE = """store AS (
  SELECT zone_id, date_trunc('hour', ts) AS ts, arg_max(trip_count, feed_seq) AS trip_count,
         arg_max(is_actual, feed_seq) AS is_actual, max(feed_seq) AS feed_seq
  FROM actual_feed WHERE trip_count IS NOT NULL GROUP BY 1, 2)"""

LOG_CTE = """logrows AS (
  SELECT zone_id, date_trunc('hour', ts) AS ts, predicted_demand, model_name, model_version, logged_at,
         feat_hour_of_day AS hour_of_day, feat_day_of_week AS day_of_week, feat_month AS month, feat_is_weekend AS is_weekend,
         feat_lag_1h AS lag_1h, feat_lag_24h AS lag_24h, feat_lag_168h AS lag_168h,
         feat_rolling_mean_3h AS rolling_mean_3h, feat_rolling_mean_24h AS rolling_mean_24h,
         feat_temperature_2m AS temperature_2m, feat_precipitation AS precipitation, feat_windspeed_10m AS windspeed_10m
  FROM prediction_log WHERE ts >= TIMESTAMP '2024-07-01' AND ts < TIMESTAMP '2024-10-01')"""

JOINED_CTE = f"""{STORE_CTE},
settled AS (SELECT zone_id, ts, trip_count FROM store WHERE ts >= TIMESTAMP '2024-07-01' AND ts < TIMESTAMP '2024-10-01' AND is_actual = 1),
{LOG_CTE},
joined AS (SELECT l.*, s.trip_count FROM logrows l JOIN settled s ON s.zone_id = l.zone_id AND s.ts = l.ts)"""

EVAL_CTE = """ev AS (SELECT unnest(generate_series(TIMESTAMP '2024-07-15 00:00:00', TIMESTAMP '2024-09-30 23:00:00', INTERVAL 1 HOUR)) AS as_of)"""

DRIFT_CTE = f"""{PROFILE_CTE},
{JOINED_CTE},
{EVAL_CTE},
joined_long AS ({_unpivot('joined', _PROFILED, 'ts')}),
binned AS (
  SELECT j.ts, j.feature, CASE WHEN j.value IS NULL THEN -2 ELSE len(list_filter(e.e[2:20], lambda x: x <= j.value)) END AS bin
  FROM joined_long j JOIN edges e USING (feature)
  UNION ALL
  SELECT j.ts, 'zone_id', CASE WHEN j.zone_id IS NULL THEN -2 ELSE coalesce(p.bin, -3) END
  FROM joined j LEFT JOIN probs p ON p.feature = 'zone_id' AND p.category = CAST(j.zone_id AS VARCHAR)),
hourly_bins AS (SELECT ts, feature, bin, count(*) AS n FROM binned GROUP BY ALL),
window_bins AS (
  SELECT e.as_of, h.feature, h.bin, sum(h.n) AS n
  FROM ev e JOIN hourly_bins h ON h.ts > e.as_of - INTERVAL 720 HOUR AND h.ts <= e.as_of GROUP BY ALL),
window_totals AS (
  SELECT as_of, feature, coalesce(sum(n) FILTER (WHERE bin <> -2), 0) AS non_null, coalesce(sum(n) FILTER (WHERE bin = -2), 0) AS nulls
  FROM window_bins GROUP BY ALL),
shares AS (
  SELECT t.as_of, p.feature, p.bin, coalesce(w.n, 0) / t.non_null AS share, p.prob
  FROM probs p JOIN window_totals t ON t.feature = p.feature AND t.non_null > 0
  LEFT JOIN window_bins w ON w.as_of = t.as_of AND w.feature = p.feature AND w.bin = p.bin)"""


def _select(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


MONITORED = "('lag_1h','lag_24h','lag_168h','rolling_mean_3h','rolling_mean_24h','temperature_2m','precipitation','windspeed_10m','hour_of_day','zone_id')"

HOURLY_DEMAND_SQL = _select(_clean_counts("c", TRAINING_MONTHS + PRODUCTION_MONTHS), "SELECT zone_id, hour_ts, trip_count FROM c")

DENSE_ZONE_GRID_SQL = _select(_grid("g", PRODUCTION_MONTHS, 0), "SELECT zone_id, hour_ts, CAST(trip_count AS BIGINT) AS trip_count FROM g_grid")

DROP_LOW_VOLUME_ZONES_SQL = _select(
    _grid("g", PRODUCTION_MONTHS, 0), "SELECT zone_id, CAST(sum(trip_count) AS BIGINT) AS total_trips FROM g_grid GROUP BY zone_id HAVING sum(trip_count) >= 1"
)

TRIP_QUALITY_REPORT_SQL = """SELECT file_month, count(*) AS rows_read,
  count(*) FILTER (WHERE pickup_datetime IS NULL) AS null_pickup,
  count(*) FILTER (WHERE pu_location_id IS NULL) AS null_zone,
  count(*) FILTER (WHERE trip_distance IS NULL OR NOT trip_distance > 0) AS bad_distance,
  count(*) FILTER (WHERE pickup_datetime IS NOT NULL AND pu_location_id IS NOT NULL AND trip_distance > 0) AS kept,
  count(*) FILTER (WHERE pickup_datetime IS NOT NULL AND pu_location_id IS NOT NULL AND trip_distance > 0
                   AND strftime(date_trunc('hour', pickup_datetime), '%Y-%m') <> file_month) AS outside_month
FROM trips GROUP BY file_month"""

INGEST_TRIP_MONTHS_SQL = f"""SELECT file_month, pickup_datetime, pu_location_id AS zone_id, passenger_count, trip_distance
FROM trips WHERE file_month IN ({_months(TRAINING_MONTHS)})"""

CHECK_ZONE_LOOKUP_SQL = "SELECT DISTINCT location_id, borough, zone, service_zone FROM zones"

BUILD_WEATHER_CACHE_SQL = _select(WEATHER_CTE, "SELECT hour_ts, temperature_2m, precipitation, windspeed_10m, source FROM weather")

BUILD_TRAINING_FEATURES_SQL = _select(
    TRAINING_CTE,
    """SELECT zone_id, hour_ts, CAST(trip_count AS BIGINT) AS trip_count, hour_of_day, day_of_week, month, is_weekend,
       lag_1h, lag_24h, lag_168h, rolling_mean_3h, rolling_mean_24h, temperature_2m, precipitation, windspeed_10m FROM features""",
)

WEATHER_NULL_SHARE_SQL = _select(
    TRAINING_CTE,
    """SELECT 'temperature_2m' AS feature, avg(CASE WHEN temperature_2m IS NULL THEN 1.0 ELSE 0.0 END) AS null_share FROM tr_full
       UNION ALL SELECT 'precipitation', avg(CASE WHEN precipitation IS NULL THEN 1.0 ELSE 0.0 END) FROM tr_full
       UNION ALL SELECT 'windspeed_10m', avg(CASE WHEN windspeed_10m IS NULL THEN 1.0 ELSE 0.0 END) FROM tr_full""",
)

TIME_SPLIT_SQL = _select(TRAINING_CTE, "SELECT zone_id, hour_ts, split FROM labelled WHERE split IS NOT NULL")

BUILD_PRODUCTION_DEMAND_SQL = _select(
    f"{WEATHER_CTE},\n{_grid('pr', PRODUCTION_MONTHS)}",
    """SELECT g.zone_id, g.hour_ts, CAST(g.trip_count AS BIGINT) AS trip_count, w.temperature_2m, w.precipitation, w.windspeed_10m
       FROM pr_grid g LEFT JOIN weather w ON w.hour_ts = g.hour_ts""",
)

COVERAGE_REPORT_SQL = _select(
    f"{WEATHER_CTE},\n{_grid('pr', PRODUCTION_MONTHS)}",
    """SELECT count(*) AS n_rows, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour,
       coalesce(bool_or(hour_ts = TIMESTAMP '2024-08-15 12:00:00'), false) AS probe_present,
       count(*) FILTER (WHERE zone_id = 1 AND hour_ts >= TIMESTAMP '2024-08-01' AND hour_ts < TIMESTAMP '2024-08-08') AS zone_rows
       FROM pr_grid""",
)

LAG_ROLLING_FEATURES_SQL = _select(
    f"{_grid('pr', PRODUCTION_MONTHS, 0)},\n{_lagged('pr_grid', 'pr_lagged')}",
    "SELECT zone_id, hour_ts, CAST(trip_count AS BIGINT) AS trip_count, lag_1h, lag_24h, lag_168h, rolling_mean_3h, rolling_mean_24h FROM pr_lagged",
)

NUMERIC_PROFILE_SQL = _select(
    PROFILE_CTE,
    """SELECT feature, count(*) AS n_rows, count(*) - count(value) AS null_count, (count(*) - count(value)) / count(*) AS null_rate,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max,
       quantile_cont(value, 0.01) AS p1, quantile_cont(value, 0.05) AS p5, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95,
       quantile_cont(value, 0.99) AS p99
       FROM train_long GROUP BY feature""",
)

REFERENCE_HISTOGRAM_SQL = _select(PROFILE_CTE, "SELECT feature, bin, lower, upper, count FROM hist")

CATEGORICAL_PROFILE_SQL = _select(
    PROFILE_CTE,
    "SELECT feature, value, share, n_distinct, null_count, null_count / (SELECT count(*) FROM train) AS null_rate FROM cat_profile",
)

REFERENCE_PROBABILITIES_SQL = _select(PROFILE_CTE, "SELECT feature, bin, category, prob FROM probs")

LOAD_ACTUAL_STORE_SQL = _select(STORE_CTE, "SELECT zone_id, ts, trip_count, is_actual, feed_seq FROM store")

SCAN_ACTUALS_SQL = _select(
    STORE_CTE, "SELECT zone_id, ts, trip_count FROM store WHERE ts >= TIMESTAMP '2024-07-01' AND ts < TIMESTAMP '2024-10-01' AND is_actual = 1"
)

KNOWN_ZONES_SQL = _select(STORE_CTE, "SELECT DISTINCT zone_id FROM store ORDER BY zone_id")

PENDING_HOURS_SQL = _select(
    STORE_CTE,
    """SELECT max(ts) AS last_hour,
       CAST(greatest(date_diff('hour', coalesce(greatest(max(ts), TIMESTAMP '2024-07-01' - INTERVAL 1 HOUR), TIMESTAMP '2024-07-01' - INTERVAL 1 HOUR),
                               TIMESTAMP '2024-10-01') - 1, 0) AS BIGINT) AS n_pending
       FROM store WHERE ts >= TIMESTAMP '2024-07-01'""",
)

SCAN_PREDICTION_LOG_SQL = _select(LOG_CTE, "SELECT * FROM logrows")

JOIN_PREDICTIONS_ACTUALS_SQL = _select(
    JOINED_CTE,
    """SELECT zone_id, ts, predicted_demand, model_version, logged_at, hour_of_day, lag_1h, lag_24h, lag_168h,
       rolling_mean_3h, rolling_mean_24h, temperature_2m, precipitation, windspeed_10m, trip_count FROM joined""",
)

VERSION_ERROR_SQL = _select(
    JOINED_CTE,
    """SELECT model_version, count(*) AS n, sqrt(avg((predicted_demand - trip_count) ^ 2)) AS rmse,
       avg(abs(predicted_demand - trip_count)) AS mae FROM joined GROUP BY model_version""",
)

ZONE_RMSE_SPREAD_SQL = _select(
    f"{JOINED_CTE}, zr AS (SELECT model_version, zone_id, sqrt(avg((predicted_demand - trip_count) ^ 2)) AS rmse FROM joined GROUP BY ALL)",
    """SELECT model_version, count(*) AS n_zones, max(rmse) AS worst_zone_rmse, median(rmse) AS median_zone_rmse,
       arg_min(zone_id, struct_pack(r := -rmse, z := zone_id)) AS worst_zone_id FROM zr GROUP BY model_version""",
)

TRAILING_SLICE_SQL = _select(
    f"{JOINED_CTE}, {EVAL_CTE}",
    """SELECT e.as_of, count(j.ts) AS n_rows, count(DISTINCT j.zone_id) AS n_zones, min(j.ts) AS first_ts, max(j.ts) AS last_ts
       FROM ev e LEFT JOIN joined j ON j.ts > e.as_of - INTERVAL 720 HOUR AND j.ts <= e.as_of GROUP BY e.as_of""",
)

BUCKET_CURRENT_SQL = _select(DRIFT_CTE, f"SELECT as_of, feature, bin, share FROM shares WHERE feature IN {MONITORED}")

FEATURE_PSI_SQL = _select(
    DRIFT_CTE,
    f"""SELECT as_of, feature, psi, psi > 0.25 AS breached, feature IN ('temperature_2m', 'windspeed_10m') AS exempt FROM (
       SELECT as_of, feature, sum((greatest(share, 1e-6) - greatest(prob, 1e-6)) * ln(greatest(share, 1e-6) / greatest(prob, 1e-6))) AS psi
       FROM shares WHERE feature IN {MONITORED} GROUP BY ALL)""",
)

LABEL_KL_SQL = _select(
    DRIFT_CTE,
    """SELECT as_of, kl, kl > 0.15 AS breached FROM (
       SELECT as_of, sum(greatest(share, 1e-6) * ln(greatest(share, 1e-6) / greatest(prob, 1e-6))) AS kl
       FROM shares WHERE feature = 'trip_count' GROUP BY as_of)""",
)

NULL_RATE_DRIFT_SQL = _select(
    DRIFT_CTE,
    f"""SELECT t.as_of, t.feature, t.nulls / (t.non_null + t.nulls) AS current_rate, r.null_rate AS reference_rate,
       (t.nulls / (t.non_null + t.nulls)) / greatest(r.null_rate, 1e-4) AS ratio,
       (t.nulls / (t.non_null + t.nulls)) / greatest(r.null_rate, 1e-4) > 2 AS breached
       FROM window_totals t JOIN null_rates r ON r.feature = t.feature
       WHERE t.feature IN {MONITORED} AND t.non_null + t.nulls > 0""",
)

ROLLING_ERROR_SQL = _select(
    f"{JOINED_CTE}, {EVAL_CTE}, wins AS (SELECT unnest([24, 168, 720]) AS window_hours)",
    """SELECT e.as_of, CAST(w.window_hours AS INTEGER) AS window_hours, count(j.ts) AS n,
       sqrt(avg((j.predicted_demand - j.trip_count) ^ 2)) AS rmse, avg(abs(j.predicted_demand - j.trip_count)) AS mae
       FROM ev e CROSS JOIN wins w
       LEFT JOIN joined j ON j.ts > e.as_of - to_hours(w.window_hours) AND j.ts <= e.as_of
       GROUP BY e.as_of, w.window_hours""",
)

ZONE_BIAS_CTE = f"""{JOINED_CTE}, {EVAL_CTE},
firsts AS (
  SELECT zone_id, ts, arg_min(predicted_demand, struct_pack(l := logged_at, p := predicted_demand)) AS predicted_demand, min(trip_count) AS trip_count
  FROM joined WHERE ts >= TIMESTAMP '2024-07-15' AND ts < TIMESTAMP '2024-10-01' GROUP BY zone_id, ts),
bias AS (
  SELECT ts AS as_of, zone_id, predicted_demand, trip_count, (predicted_demand - trip_count) / trip_count AS bias,
         abs((predicted_demand - trip_count) / trip_count) > 0.25 AS breached
  FROM firsts WHERE trip_count >= 5)"""

ZONE_BIAS_SQL = _select(ZONE_BIAS_CTE, "SELECT * FROM bias")

BIAS_STREAK_SQL = _select(
    f"""{ZONE_BIAS_CTE},
runs AS (
  SELECT zone_id, as_of, date_diff('hour', TIMESTAMP '1970-01-01', as_of) - row_number() OVER (PARTITION BY zone_id ORDER BY as_of) AS run
  FROM bias WHERE breached),
streaks AS (SELECT zone_id, as_of, row_number() OVER (PARTITION BY zone_id, run ORDER BY as_of) AS streak FROM runs)""",
    """SELECT b.as_of, b.zone_id, CAST(coalesce(s.streak, 0) AS INTEGER) AS streak, coalesce(s.streak, 0) >= 3 AS alert
       FROM bias b LEFT JOIN streaks s ON s.zone_id = b.zone_id AND s.as_of = b.as_of""",
)

CALIBRATION_ERROR_SQL = _select(
    f"{JOINED_CTE}, {EVAL_CTE}",
    """SELECT as_of, zone_id, mean_pred, mean_actual, abs(mean_pred - mean_actual) / mean_actual AS error,
       abs(mean_pred - mean_actual) / mean_actual > 0.10 AS breached FROM (
         SELECT e.as_of, j.zone_id, avg(j.predicted_demand) AS mean_pred, avg(j.trip_count) AS mean_actual
         FROM ev e JOIN joined j ON j.ts > e.as_of - INTERVAL 24 HOUR AND j.ts <= e.as_of GROUP BY ALL)
       WHERE mean_actual >= 5""",
)

VARIANCE_BAND_SQL = _select(
    f"""{JOINED_CTE}, {EVAL_CTE},
cur AS (SELECT e.as_of, count(j.ts) AS n, var_samp(j.predicted_demand) AS v FROM ev e
        LEFT JOIN joined j ON j.ts > e.as_of - INTERVAL 24 HOUR AND j.ts <= e.as_of GROUP BY e.as_of),
base AS (SELECT e.as_of, count(j.ts) AS n, var_samp(j.predicted_demand) AS v FROM ev e
         LEFT JOIN joined j ON j.ts > e.as_of - INTERVAL 720 HOUR AND j.ts <= e.as_of - INTERVAL 24 HOUR GROUP BY e.as_of)""",
    """SELECT c.as_of, c.n AS n_current, b.n AS n_baseline, c.v AS current_var, b.v AS baseline_var,
       CASE WHEN c.n = 0 OR b.n = 0 THEN false WHEN c.v IS NULL OR b.v IS NULL THEN true
            ELSE c.v < b.v / 2 OR c.v > b.v * 2 END AS breached
       FROM cur c JOIN base b USING (as_of)""",
)

CHAMPION_TIMELINE_SQL = """WITH sets AS (
  SELECT DISTINCT * FROM registry_events WHERE event_type = 'alias_set' AND alias = 'champion'),
t AS (SELECT model_name, version, event_at AS valid_from,
             lead(event_at) OVER (PARTITION BY model_name ORDER BY event_at, event_id) AS valid_to FROM sets)
SELECT * FROM t WHERE valid_to IS NULL OR valid_to > valid_from"""

_SPEARMAN_PAIRS = f"""pairs AS (
  SELECT feature, value AS x, j.predicted_demand AS y, j.ts
  FROM ({' UNION ALL '.join(f"SELECT ts, predicted_demand, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM joined" for c in _NUMERIC)}) j
  WHERE value IS NOT NULL AND predicted_demand IS NOT NULL)"""


def _spearman(where: str) -> str:
    return f"""ranked AS (
  SELECT feature, rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY feature ORDER BY y) + (count(*) OVER (PARTITION BY feature, y) - 1) / 2.0 AS ry
  FROM pairs WHERE {where}),
rho AS (
  SELECT feature, count(*) AS n_pairs,
         CASE WHEN count(*) >= 10 AND stddev_pop(rx) > 0 AND stddev_pop(ry) > 0 THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS rho
  FROM ranked GROUP BY feature)"""


SPEARMAN_BY_FEATURE_SQL = _select(
    f"{JOINED_CTE}, {_SPEARMAN_PAIRS}, {_spearman("ts >= TIMESTAMP '2024-07-08' AND ts < TIMESTAMP '2024-10-01'")}",
    "SELECT feature, n_pairs, rho FROM rho",
)

CORRELATION_BASELINE_SQL = _select(
    f"{JOINED_CTE}, {_SPEARMAN_PAIRS}, {_spearman('ts < (SELECT min(ts) FROM joined) + INTERVAL 720 HOUR')}",
    "SELECT '1' AS version, feature, n_pairs, rho FROM rho WHERE rho IS NOT NULL",
)

RETRAIN_SPLIT_SQL = _select(
    JOINED_CTE,
    """SELECT split, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts FROM (
       SELECT ts, CASE WHEN ts <= TIMESTAMP '2024-08-27 12:00:00' - INTERVAL 5 DAY THEN 'train' ELSE 'holdout' END AS split
       FROM joined WHERE ts > TIMESTAMP '2024-08-27 12:00:00' - INTERVAL 30 DAY AND ts <= TIMESTAMP '2024-08-27 12:00:00') GROUP BY split""",
)

PROMOTION_GATE_SQL = _select(
    JOINED_CTE,
    """SELECT champion_rmse, challenger_rmse, (champion_rmse - challenger_rmse) / nullif(champion_rmse, 0) AS improvement,
       coalesce((champion_rmse - challenger_rmse) / nullif(champion_rmse, 0) > 0.05, false) AS promote FROM (
         SELECT sqrt(avg((predicted_demand - trip_count) ^ 2)) AS champion_rmse,
                sqrt(avg(((lag_24h + lag_168h) / 2 - trip_count) ^ 2)) AS challenger_rmse
         FROM joined WHERE ts > TIMESTAMP '2024-08-27 12:00:00' - INTERVAL 5 DAY AND ts <= TIMESTAMP '2024-08-27 12:00:00')""",
)

POINT_IN_TIME_FEATURES_SQL = _select(
    f"""{WEATHER_CTE}, {STORE_CTE},
known AS (SELECT DISTINCT zone_id FROM store),
req AS (
  SELECT request_id, date_trunc('hour', target_ts) AS h, unnest(list_distinct(zone_ids)) AS zone_id FROM score_requests WHERE zone_ids IS NOT NULL
  UNION ALL
  SELECT r.request_id, date_trunc('hour', r.target_ts), k.zone_id FROM score_requests r CROSS JOIN known k WHERE r.zone_ids IS NULL),
feat AS (
  SELECT q.request_id, q.zone_id, q.h AS hour_ts,
         (SELECT trip_count FROM store s WHERE s.zone_id = q.zone_id AND s.ts = q.h - INTERVAL 1 HOUR) AS lag_1h,
         (SELECT trip_count FROM store s WHERE s.zone_id = q.zone_id AND s.ts = q.h - INTERVAL 24 HOUR) AS lag_24h,
         (SELECT trip_count FROM store s WHERE s.zone_id = q.zone_id AND s.ts = q.h - INTERVAL 168 HOUR) AS lag_168h,
         (SELECT CASE WHEN count(*) = 3 THEN avg(trip_count) END FROM store s WHERE s.zone_id = q.zone_id AND s.ts >= q.h - INTERVAL 3 HOUR AND s.ts < q.h) AS rolling_mean_3h,
         (SELECT CASE WHEN count(*) = 24 THEN avg(trip_count) END FROM store s WHERE s.zone_id = q.zone_id AND s.ts >= q.h - INTERVAL 24 HOUR AND s.ts < q.h) AS rolling_mean_24h
  FROM req q WHERE q.zone_id IS NOT NULL)""",
    """SELECT f.request_id, f.zone_id, f.hour_ts, CAST(hour(f.hour_ts) AS INTEGER) AS hour_of_day,
       CAST(isodow(f.hour_ts) - 1 AS INTEGER) AS day_of_week, CAST(month(f.hour_ts) AS INTEGER) AS month,
       CASE WHEN isodow(f.hour_ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       f.lag_1h, f.lag_24h, f.lag_168h, f.rolling_mean_3h, f.rolling_mean_24h, w.temperature_2m, w.precipitation, w.windspeed_10m
       FROM feat f JOIN weather w ON w.hour_ts = f.hour_ts
       WHERE f.lag_1h IS NOT NULL AND f.lag_24h IS NOT NULL AND f.lag_168h IS NOT NULL
         AND f.rolling_mean_3h IS NOT NULL AND f.rolling_mean_24h IS NOT NULL""",
)

MONTHLY_PSI_SQL = _select(
    DRIFT_CTE,
    f"""SELECT strftime(as_of, '%Y-%m') AS month, feature, avg(psi) AS mean_psi, count(*) AS n_hours FROM (
       SELECT as_of, feature, sum((greatest(share, 1e-6) - greatest(prob, 1e-6)) * ln(greatest(share, 1e-6) / greatest(prob, 1e-6))) AS psi
       FROM shares WHERE feature IN {MONITORED} GROUP BY ALL) GROUP BY ALL""",
)

RANK_FEATURES_BY_PSI_SQL = _select(
    DRIFT_CTE,
    f"""SELECT feature, mean_psi, CAST(row_number() OVER (ORDER BY mean_psi DESC, feature) AS INTEGER) AS rank FROM (
       SELECT feature, avg(psi) AS mean_psi FROM (
         SELECT as_of, feature, sum((greatest(share, 1e-6) - greatest(prob, 1e-6)) * ln(greatest(share, 1e-6) / greatest(prob, 1e-6))) AS psi
         FROM shares WHERE feature IN {MONITORED} GROUP BY ALL) GROUP BY feature)""",
)

NOISY_ZONES_SQL = _select(
    f"""{ZONE_BIAS_CTE},
runs AS (
  SELECT zone_id, as_of, date_diff('hour', TIMESTAMP '1970-01-01', as_of) - row_number() OVER (PARTITION BY zone_id ORDER BY as_of) AS run
  FROM bias WHERE breached),
streaks AS (SELECT zone_id, as_of, row_number() OVER (PARTITION BY zone_id, run ORDER BY as_of) AS streak FROM runs),
cal AS (
  SELECT e.as_of, j.zone_id, avg(j.predicted_demand) AS mp, avg(j.trip_count) AS ma
  FROM ev e JOIN joined j ON j.ts > e.as_of - INTERVAL 24 HOUR AND j.ts <= e.as_of GROUP BY ALL),
flags AS (
  SELECT 'bias' AS kind, zone_id, as_of FROM streaks WHERE streak >= 3
  UNION ALL
  SELECT 'calibration', zone_id, as_of FROM cal WHERE ma >= 5 AND abs(mp - ma) / ma > 0.10),
per_zone AS (SELECT kind, zone_id, count(*) AS hours_flagged FROM flags GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY hours_flagged DESC, zone_id) AS rank,
         count(*) OVER (PARTITION BY kind) AS n_ever_flagged
  FROM per_zone),
volume AS (SELECT zone_id, avg(trip_count) AS mean_volume FROM settled GROUP BY zone_id)""",
    """SELECT r.kind, CAST(r.rank AS INTEGER) AS rank, r.zone_id, r.hours_flagged, v.mean_volume, r.n_ever_flagged
       FROM ranked r LEFT JOIN volume v ON v.zone_id = r.zone_id WHERE r.rank <= 15""",
)

_NUMERIC_LIST = "(" + ", ".join(f"'{c}'" for c in _NUMERIC) + ")"

PERIOD_COMPARISON_SQL = _select(
    f"""{PROFILE_CTE},
{JOINED_CTE},
joined_long AS ({_unpivot('joined', _NUMERIC, 'ts')}),
periods AS (
  SELECT CASE WHEN ts >= TIMESTAMP '2024-07-08' AND ts < TIMESTAMP '2024-08-20' THEN 'before'
              WHEN ts >= TIMESTAMP '2024-08-20' AND ts < TIMESTAMP '2024-10-01' THEN 'after' END AS period, feature, value
  FROM joined_long)""",
    f"""SELECT period, feature, count(value) AS n, min(value) AS min, avg(value) AS mean, max(value) AS max, count(DISTINCT value) AS n_distinct
       FROM periods WHERE period IS NOT NULL GROUP BY ALL
       UNION ALL
       SELECT 'reference', feature, CAST(NULL AS BIGINT), min(value), avg(value), max(value), CAST(NULL AS BIGINT)
       FROM train_long WHERE feature IN {_NUMERIC_LIST} GROUP BY feature""",
)

# Query name -> statement, for the tests that compare each job with its SQL.
_AUDITED = {f"lag_{k}h": f"(SELECT trip_count FROM store s WHERE s.zone_id = l.zone_id AND s.ts = l.ts - INTERVAL {k} HOUR)" for k in (1, 24, 168)} | {
    f"rolling_mean_{n}h": f"(SELECT CASE WHEN count(*) = {n} THEN avg(trip_count) END FROM store s WHERE s.zone_id = l.zone_id AND s.ts >= l.ts - INTERVAL {n} HOUR AND s.ts < l.ts)"
    for n in (3, 24)
} | {c: f"(SELECT {c} FROM weather w WHERE w.hour_ts = l.ts)" for c in ("temperature_2m", "precipitation", "windspeed_10m")}

AUDIT_LOGGED_INPUTS_SQL = _select(
    f"{STORE_CTE}, {LOG_CTE}, {WEATHER_CTE}, pairs AS ("
    + " UNION ALL ".join(f"SELECT CAST(l.ts AS DATE) AS day, '{c}' AS feature, l.{c} AS a, {found} AS b FROM logrows l" for c, found in _AUDITED.items())
    + ")",
    """SELECT day, feature, count(*) AS n_rows, count(*) FILTER (a IS NOT NULL AND b IS NULL) AS n_only_logged,
        count(*) FILTER (a IS NULL AND b IS NOT NULL) AS n_only_recomputed, count(*) FILTER (abs(a - b) > 1e-6) AS n_different,
        max(abs(a - b)) FILTER (abs(a - b) > 1e-6) AS max_abs_diff
    FROM pairs GROUP BY day, feature""",
)

REFRESH_HOURLY_DEMAND_SQL = """
WITH shares AS (
  SELECT file_month, pu_location_id AS zone_id, date_trunc('hour', pickup_datetime) AS hour_ts, count(*) AS n
  FROM trips WHERE pickup_datetime IS NOT NULL AND pu_location_id IS NOT NULL AND trip_distance > 0 GROUP BY ALL),
marked AS (
  SELECT *, EXISTS (SELECT 1 FROM shares e WHERE e.zone_id = s.zone_id AND e.hour_ts = s.hour_ts AND e.file_month < s.file_month) AS earlier FROM shares s)
SELECT file_month, strftime(hour_ts, '%Y-%m') AS demand_month, sum(n)::BIGINT AS n_trips,
  count(*) FILTER (NOT earlier) AS n_new, count(*) FILTER (earlier) AS n_changed
FROM marked GROUP BY ALL
"""

BY_QUERY = {
    "audit_logged_inputs": AUDIT_LOGGED_INPUTS_SQL,
    "hourly_demand": HOURLY_DEMAND_SQL,
    "refresh_hourly_demand": REFRESH_HOURLY_DEMAND_SQL,
    "dense_zone_grid": DENSE_ZONE_GRID_SQL,
    "drop_low_volume_zones": DROP_LOW_VOLUME_ZONES_SQL,
    "trip_quality_report": TRIP_QUALITY_REPORT_SQL,
    "ingest_trip_months": INGEST_TRIP_MONTHS_SQL,
    "check_zone_lookup": CHECK_ZONE_LOOKUP_SQL,
    "build_weather_cache": BUILD_WEATHER_CACHE_SQL,
    "build_training_features": BUILD_TRAINING_FEATURES_SQL,
    "weather_null_share": WEATHER_NULL_SHARE_SQL,
    "time_split": TIME_SPLIT_SQL,
    "build_production_demand": BUILD_PRODUCTION_DEMAND_SQL,
    "coverage_report": COVERAGE_REPORT_SQL,
    "lag_rolling_features": LAG_ROLLING_FEATURES_SQL,
    "numeric_profile": NUMERIC_PROFILE_SQL,
    "reference_histogram": REFERENCE_HISTOGRAM_SQL,
    "categorical_profile": CATEGORICAL_PROFILE_SQL,
    "reference_probabilities": REFERENCE_PROBABILITIES_SQL,
    "load_actual_store": LOAD_ACTUAL_STORE_SQL,
    "scan_actuals": SCAN_ACTUALS_SQL,
    "known_zones": KNOWN_ZONES_SQL,
    "pending_hours": PENDING_HOURS_SQL,
    "scan_prediction_log": SCAN_PREDICTION_LOG_SQL,
    "join_predictions_actuals": JOIN_PREDICTIONS_ACTUALS_SQL,
    "version_error": VERSION_ERROR_SQL,
    "zone_rmse_spread": ZONE_RMSE_SPREAD_SQL,
    "trailing_slice": TRAILING_SLICE_SQL,
    "bucket_current": BUCKET_CURRENT_SQL,
    "feature_psi": FEATURE_PSI_SQL,
    "label_kl": LABEL_KL_SQL,
    "null_rate_drift": NULL_RATE_DRIFT_SQL,
    "rolling_error": ROLLING_ERROR_SQL,
    "zone_bias": ZONE_BIAS_SQL,
    "bias_streak": BIAS_STREAK_SQL,
    "calibration_error": CALIBRATION_ERROR_SQL,
    "variance_band": VARIANCE_BAND_SQL,
    "spearman_by_feature": SPEARMAN_BY_FEATURE_SQL,
    "correlation_baseline": CORRELATION_BASELINE_SQL,
    "retrain_split": RETRAIN_SPLIT_SQL,
    "promotion_gate": PROMOTION_GATE_SQL,
    "monthly_psi": MONTHLY_PSI_SQL,
    "rank_features_by_psi": RANK_FEATURES_BY_PSI_SQL,
    "noisy_zones": NOISY_ZONES_SQL,
    "period_comparison": PERIOD_COMPARISON_SQL,
}
