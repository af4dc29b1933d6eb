"""Profiling jobs: sheets, calendar coverage, distributions and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.functions.expressions import SKY_CLASSES, clear_sky_index, pearson, pair_count, sky_condition
from helioframe.operators import profile as pf
from helioframe.operators.features import add_lags
from helioframe.plans.datasets import K_SQL_EXPR, SKY_LABEL_SQL_EXPR, quantile_sql, round_sql
from helioframe.session import materialize
from helioframe.sources import sheets
from helioframe.sources.tables import IRRADIANCE, READING_COLUMNS, raw_readings, readings, table

CORRELATED = ["ghi", "dni", "dhi", "clearsky_ghi", "cloud_type", "temperature", "dew_point",
              "relative_humidity", "wind_speed", "pressure", "precipitable_water", "surface_albedo",
              "solar_zenith_angle", "output_power"]
SUMMARY_WEATHER = ["temperature", "dew_point", "relative_humidity", "wind_speed", "wind_direction",
                   "pressure", "precipitable_water", "surface_albedo", "solar_zenith_angle"]
SHIFT_VARIABLES = ["temperature", "dew_point", "relative_humidity", "wind_speed", "pressure", "ghi",
                   "dni", "dhi", "output_power"]
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def source_name_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """City token and year range of every export sheet name."""
    return sheets.parsed_names(table(spark, data_dir, "source_files"))


def site_source_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of each site's longest export sheet."""
    chosen = sheets.select_site_sheets(readings(spark, data_dir).select("reading_id", "site_id",
                                                                       "source_name"))
    return chosen.select("site_id", "source_name", "reading_id", "span_years")


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and extra column titles per export file."""
    return sheets.header_conformance(table(spark, data_dir, "source_files"))


def union_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical multi-site table: each site's longest sheet, with its city."""
    chosen = sheets.select_site_sheets(readings(spark, data_dir))
    return chosen.select("reading_id", "site_id", sheets.parse_source_name()["city"].alias("city"),
                         "ts", "ghi", "clearsky_ghi", "cloud_type", "output_power")


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet: city, years, rows, meters and the reading time range."""
    parts = sheets.parse_source_name()
    agg = readings(spark, data_dir).groupBy("source_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("meter_id").alias("meters"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return agg.select("source_name", parts["city"].alias("city"), parts["year_from"].alias("year_from"),
                      parts["year_to"].alias("year_to"), "rows", "meters", "first_ts", "last_ts")


def column_role(name: str) -> str:
    if name in ("year", "month", "day", "hour", "minute"):
        return "temporal"
    return {"cloud_type": "categorical", "output_power": "target", "reading_id": "id",
            "meter_id": "id", "site_id": "id", "source_name": "text"}.get(name, "numerical")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, role, missing percentage and exact distinct count of every column."""
    rows = raw_readings(spark, data_dir)
    fields = rows.schema.fields
    clean = rows.select(*[
        (F.nanvl(F.col(f.name), F.lit(None).cast("double")) if f.dataType.typeName() == "double"
         else F.col(f.name)).alias(f.name) for f in fields])
    agg = clean.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)],
                    *[F.count_distinct(F.col(f.name)).alias(f"d{i}") for i, f in enumerate(fields)])
    cells = F.array(*[F.struct(
        F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
        F.lit(column_role(f.name)).alias("role"),
        F.round(F.lit(100.0) * (F.col("_n") - F.col(f"c{i}")) / F.col("_n"), 3).alias("missing_pct"),
        F.col(f"d{i}").alias("distinct")) for i, f in enumerate(fields)])
    return agg.select(F.explode(cells).alias("_c")).select("_c.*")


def sampling_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per time-of-day slot and those outside 10:00-15:00."""
    minute_of_day = F.col("hour") * 60 + F.col("minute")
    outside = (minute_of_day < 600) | (minute_of_day > 900)
    slots = (raw_readings(spark, data_dir).groupBy("hour", "minute")
             .agg(F.count(F.lit(1)).alias("rows")).withColumn("outside", outside))
    total = (slots.groupBy().agg(F.coalesce(F.sum(F.when(F.col("outside"), F.col("rows"))), F.lit(0))
                                 .cast("long").alias("rows"))
             .select(F.lit(None).cast("long").alias("hour"), F.lit(None).cast("long").alias("minute"),
                     "rows", F.lit(None).cast("boolean").alias("outside")))
    return slots.unionByName(total)


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: date range, expected, observed and missing days, rows per observed day.

    Readings without a valid date belong to no day.
    """
    days = (readings(spark, data_dir).withColumn("d", F.to_date("ts"))
            .groupBy("meter_id", "d").agg(F.count(F.lit(1)).alias("c")))
    rows_day = F.when(F.col("d").isNotNull(), F.col("c"))
    agg = days.groupBy("meter_id").agg(
        F.min("d").alias("first_day"), F.max("d").alias("last_day"),
        F.count("d").alias("observed_days"), F.min(rows_day).alias("min_rows_day"),
        F.max(rows_day).alias("max_rows_day"))
    expected = (F.datediff("last_day", "first_day") + 1).cast("long")
    return agg.select("meter_id", "first_day", "last_day", expected.alias("expected_days"),
                      "observed_days", (expected - F.col("observed_days")).alias("missing_days"),
                      "min_rows_day", "max_rows_day")


def site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city token: year span, sheets, and rows of the longest sheet."""
    rows = raw_readings(spark, data_dir)
    per_sheet = rows.groupBy("source_name").agg(F.count(F.lit(1)).alias("rows"))
    parts = sheets.parse_source_name()
    per_sheet = per_sheet.withColumns({k: parts[k] for k in ("city", "year_from", "year_to")}) \
        .withColumn("span", F.coalesce(parts["span_years"], F.lit(0)))
    return per_sheet.groupBy("city").agg(
        F.min("year_from").alias("first_year"), F.max("year_to").alias("last_year"),
        F.count(F.lit(1)).alias("sheets"),
        F.max_by("rows", F.struct("span", "source_name")).alias("longest_rows"))


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output power per site: count, missing, mean, deviation, quartiles and extremes."""
    return pf.describe_numeric(readings(spark, data_dir), ["site_id"], "output_power")


def first_complete_day(spark: SparkSession, data_dir: str, rows_per_day: int = 11) -> DataFrame:
    """Each meter's readings on its first day with exactly ``rows_per_day`` rows."""
    rows = readings(spark, data_dir).withColumn("day_", F.to_date("ts"))
    first = (rows.groupBy("meter_id", "day_").agg(F.count(F.lit(1)).alias("c"))
             .filter(F.col("c") == rows_per_day).groupBy("meter_id").agg(F.min("day_").alias("day_")))
    return (rows.join(first, ["meter_id", "day_"])
            .select("meter_id", F.col("day_").alias("day"), "reading_id", "hour", "minute",
                    "output_power"))


def time_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean output power per site by fractional hour and by month."""
    rows = readings(spark, data_dir)
    hour = rows.groupBy("site_id", (F.col("hour") + F.col("minute") / 60.0).alias("slot")).agg(
        F.avg("output_power").alias("mean_power"), F.count("output_power").alias("n"))
    month = rows.groupBy("site_id", F.col("month").cast("double").alias("slot")).agg(
        F.avg("output_power").alias("mean_power"), F.count("output_power").alias("n"))
    return (hour.withColumn("kind", F.lit("hour")).unionByName(month.withColumn("kind", F.lit("month")))
            .select("site_id", "kind", "slot", "mean_power", "n"))


def site_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the six irradiance columns per site."""
    return readings(spark, data_dir).groupBy("site_id").agg(
        *[F.round(F.avg(c), 1).alias(c) for c in IRRADIANCE])


def index_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the clear-sky index and the sky-class shares over all readings."""
    k = clear_sky_index()
    rows = readings(spark, data_dir).select(k.alias("k")).withColumn("label", sky_condition("k"))
    q = F.percentile("k", [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])
    agg = rows.agg(
        F.count("k").alias("n"), F.avg("k").alias("mean"), F.stddev_samp("k").alias("std"),
        F.min("k").alias("min"), F.max("k").alias("max"), q.alias("_q"),
        F.count_if(F.col("k").isNull()).alias("missing"),
        F.count_if(F.col("k") == float("inf")).alias("infinite"),
        F.count_if(F.col("k") > 1.5).alias("above_1_5"),
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.col("label") == c).alias(f"_c{i}") for i, c in enumerate(SKY_CLASSES)])
    return agg.select(
        "n", "mean", "std", "min", "max",
        *[F.col("_q")[i].alias(f"p{p}") for i, p in enumerate([1, 5, 25, 50, 75, 95, 99])],
        "missing", "infinite", "above_1_5",
        *[(F.col(f"_c{i}") / F.col("_all")).alias(n)
          for i, n in enumerate(["share_clear", "share_partly", "share_overcast"])])


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud type codes with names, counts, percentages and a rarity flag."""
    counts = raw_readings(spark, data_dir).groupBy("cloud_type").agg(F.count(F.lit(1)).alias("rows"))
    codes = table(spark, data_dir, "cloud_codes").select(
        F.col("cloud_code").alias("cloud_type"), F.col("description").alias("name"))
    total = F.sum("rows").over(Window.partitionBy())
    return (counts.join(F.broadcast(codes), "cloud_type", "left")
            .withColumn("pct", F.round(F.lit(100.0) * F.col("rows") / total, 2))
            .select("cloud_type", F.coalesce(F.col("name"), F.lit("Unknown code")).alias("name"),
                    "rows", "pct", (F.col("pct") < 1).alias("rare")))


def site_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled counts per site by cloud type and by sky class, long form."""
    rows = readings(spark, data_dir).select("site_id", "cloud_type",
                                            sky_condition(clear_sky_index()).alias("sky"))
    rows = materialize(spark, rows, "crosstab_rows")
    cloud = pf.zero_filled_counts(rows, "site_id", "cloud_type").withColumn("kind", F.lit("cloud_type"))
    sky = pf.zero_filled_counts(rows, "site_id", "sky", SKY_CLASSES).withColumn("kind", F.lit("sky_class"))
    return cloud.unionByName(sky).select("site_id", "kind", "value", "rows")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, deviation, extremes and missing count of nine weather columns."""
    rows = readings(spark, data_dir)
    agg = rows.agg(*[e for c in SUMMARY_WEATHER for e in (
        F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__std"), F.min(c).alias(f"{c}__min"),
        F.max(c).alias(f"{c}__max"), F.count_if(F.col(c).isNull()).alias(f"{c}__missing"))])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               *[F.round(F.col(f"{c}__{s}").cast("double"), 2).alias(s)
                                 for s in ("mean", "std", "min", "max")],
                               F.col(f"{c}__missing").alias("missing")) for c in SUMMARY_WEATHER])
    return agg.select(F.explode(cells).alias("_c")).select("_c.*")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between fourteen numeric columns, pairwise complete."""
    return pf.correlation_pairs(readings(spark, data_dir), CORRELATED)


def site_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of GHI with output power within each site."""
    return readings(spark, data_dir).groupBy("site_id").agg(
        pearson("ghi", "output_power").alias("r"), pair_count("ghi", "output_power").cast("long").alias("n"))


def target_scale_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites' output scales: max over mean and max over the smallest site's max."""
    summary = target_summary(spark, data_dir)
    everything = Window.partitionBy()
    top, bottom = F.max("max").over(everything), F.min("max").over(everything)
    return summary.select(
        "site_id", F.when(F.col("mean") != 0, F.col("max") / F.col("mean")).alias("peak_to_mean"),
        F.when(bottom != 0, F.col("max") / bottom).alias("vs_smallest"),
        (F.col("max") == top).alias("is_largest"), (F.col("max") == bottom).alias("is_smallest"))


def regime_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, Medium and High output counts per site, with terciles of the whole series."""
    rows = readings(spark, data_dir)
    edges = rows.groupBy("site_id").agg(F.percentile("output_power", [1.0 / 3, 2.0 / 3]).alias("_q")) \
        .select("site_id", F.col("_q")[0].alias("low"), F.col("_q")[1].alias("high"))
    v = F.col("output_power")
    return (rows.join(edges, "site_id").groupBy("site_id").agg(
        F.first("low").alias("low"), F.first("high").alias("high"),
        F.count_if(v <= F.col("low")).alias("low_n"),
        F.count_if((v > F.col("low")) & (v <= F.col("high"))).alias("medium_n"),
        F.count_if(v > F.col("high")).alias("high_n")))


def autocorrelation(spark: SparkSession, data_dir: str, lags=(1, 2, 6)) -> DataFrame:
    """Correlation of each meter's output power with its positional lags."""
    rows = readings(spark, data_dir).select("reading_id", "meter_id", "ts", "output_power")
    return pf.positional_autocorrelation(add_lags(rows, "output_power", lags), ["meter_id"],
                                         "output_power", lags)


def distribution_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Fixed-range histograms of output power and clear-sky index per site."""
    rows = readings(spark, data_dir).select("site_id", "output_power", clear_sky_index().alias("k"))
    parts = [pf.histogram(rows, ["site_id"], v, bins).withColumn("variable", F.lit(v))
             for v in ("output_power", "k")]
    return parts[0].unionByName(parts[1]).select("site_id", "variable", "bin", "lo_edge", "hi_edge",
                                                 "count", "density")


def power_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of output power per site on a 200-point grid."""
    return pf.kernel_density(readings(spark, data_dir), ["site_id"], "output_power", points)


def domain_shift(spark: SparkSession, data_dir: str, source_site: int = 1) -> DataFrame:
    """Standardized mean differences of nine variables between a source site and each other site."""
    moments = pf.grouped_moments(readings(spark, data_dir), ["site_id"], SHIFT_VARIABLES)
    src = moments.filter(F.col("site_id") == source_site).select(
        "variable", F.col("mean").alias("source_mean"), F.col("std").alias("source_std"),
        F.col("var").alias("_vs"))
    tgt = moments.filter(F.col("site_id") != source_site).select(
        F.col("site_id").alias("target_site_id"), "variable", F.col("mean").alias("target_mean"),
        F.col("std").alias("target_std"), F.col("var").alias("_vt"))
    den = F.sqrt((F.col("_vs") + F.col("_vt")) / 2)
    return (tgt.join(src, "variable")
            .select("target_site_id", "variable", "source_mean", "source_std", "target_mean", "target_std",
                    F.when(den != 0, (F.col("source_mean") - F.col("target_mean")) / den).alias("shift")))


def power_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate output power percentiles per site; rank error at most n / accuracy."""
    agg = readings(spark, data_dir).groupBy("site_id").agg(
        F.percentile_approx("output_power", QUANTILES, accuracy).alias("_q"),
        F.count("output_power").alias("n"))
    cells = F.array(*[F.struct(F.lit(q).alias("q"), F.col("_q")[i].alias("value"))
                      for i, q in enumerate(QUANTILES)])
    return agg.filter(F.col("n") > 0).select("site_id", F.explode(cells).alias("_c"), "n") \
        .select("site_id", "_c.q", "_c.value", "n")


_PARSE = """lower(split_part(trim(source_name), ' ', 1)) AS city,
  CASE WHEN len(regexp_extract_all(trim(source_name), '''(\\d{2})', 1)) = 2
       THEN 2000 + regexp_extract_all(trim(source_name), '''(\\d{2})', 1)[1]::INT END AS year_from,
  CASE WHEN len(regexp_extract_all(trim(source_name), '''(\\d{2})', 1)) = 2
       THEN 2000 + regexp_extract_all(trim(source_name), '''(\\d{2})', 1)[2]::INT END AS year_to"""

SOURCE_NAME_PARSE_SQL = f"""
SELECT source_name, city, year_from, year_to, year_to - year_from + 1 AS span_years
FROM (SELECT source_name, {_PARSE} FROM (SELECT DISTINCT source_name FROM source_files))
"""

_CHOSEN = f"""pairs AS (
  SELECT site_id, source_name, coalesce(year_to - year_from + 1, 0) AS span_years
  FROM (SELECT DISTINCT site_id, source_name FROM meter_readings), LATERAL (SELECT {_PARSE})
), chosen AS (
  SELECT site_id, arg_max(source_name, (span_years, source_name)) AS source_name,
         max(span_years) AS span_years FROM pairs GROUP BY site_id
)"""

SITE_SOURCE_SELECT_SQL = f"""
WITH {_CHOSEN}
SELECT m.site_id, m.source_name, m.reading_id, c.span_years::INT AS span_years
FROM meter_readings m JOIN chosen c USING (site_id, source_name)
"""

UNION_SITES_SQL = f"""
WITH {_CHOSEN}
SELECT m.reading_id, m.site_id, lower(split_part(trim(m.source_name), ' ', 1)) AS city,
  make_timestamp(year, month, day, hour, minute, 0) AS ts, ghi, clearsky_ghi, cloud_type, output_power
FROM meter_readings m JOIN chosen c USING (site_id, source_name)
"""

SCHEMA_CONFORMANCE_SQL = """
WITH f AS (SELECT file_id, source_name, coalesce(header, []::VARCHAR[]) AS h FROM source_files),
e AS (SELECT unnest(['{exp}']) AS title),
ok AS (SELECT file_id, bool_and(list_contains(h, r)) AS loads_ok
       FROM f, (SELECT unnest(['{req}']) AS r) GROUP BY file_id),
d AS (
  SELECT file_id, source_name, 'missing' AS kind, title FROM f, e WHERE NOT list_contains(h, title)
  UNION
  SELECT DISTINCT file_id, source_name, 'extra', t FROM (SELECT file_id, source_name, unnest(h) AS t FROM f)
  WHERE t NOT IN (SELECT title FROM e)
)
SELECT file_id, source_name, kind, title, loads_ok FROM d JOIN ok USING (file_id)
""".replace("{exp}", "', '".join(sheets.EXPECTED_HEADER)).replace("{req}", "', '".join(sheets.REQUIRED_TITLES))

_TS = "make_timestamp(year, month, day, hour, minute, 0)"

SOURCE_SUMMARY_SQL = f"""
SELECT source_name, {_PARSE}, count(*) AS rows, count(DISTINCT meter_id) AS meters,
  min({_TS}) AS first_ts, max({_TS}) AS last_ts
FROM meter_readings GROUP BY source_name
"""

SAMPLING_SLOTS_SQL = """
WITH s AS (SELECT hour, minute, count(*) AS rows, (hour * 60 + minute < 600 OR hour * 60 + minute > 900) AS outside
           FROM meter_readings GROUP BY hour, minute)
SELECT * FROM s
UNION ALL SELECT NULL, NULL, coalesce(sum(rows) FILTER (WHERE outside), 0), NULL FROM s
"""

CALENDAR_COVERAGE_SQL = """
WITH d AS (SELECT meter_id, make_date(year, month, day) AS d, count(*) AS c FROM meter_readings GROUP BY ALL)
SELECT meter_id, min(d) AS first_day, max(d) AS last_day, date_diff('day', min(d), max(d)) + 1 AS expected_days,
  count(*) AS observed_days, date_diff('day', min(d), max(d)) + 1 - count(*) AS missing_days,
  min(c) AS min_rows_day, max(c) AS max_rows_day
FROM d GROUP BY meter_id
"""

SITE_COVERAGE_SQL = f"""
WITH s AS (SELECT source_name, count(*) AS rows FROM meter_readings GROUP BY source_name),
p AS (SELECT s.*, {_PARSE} FROM s)
SELECT city, min(year_from)::INT AS first_year, max(year_to)::INT AS last_year, count(*) AS sheets,
  arg_max(rows, (coalesce(year_to - year_from + 1, 0), source_name)) AS longest_rows
FROM p GROUP BY city
"""

_Y = "CASE WHEN isnan(output_power) THEN NULL ELSE output_power END"

TARGET_SUMMARY_SQL = f"""
SELECT site_id, count(y) AS n, count(*) FILTER (WHERE y IS NULL) AS missing, {round_sql('avg(y)', 2)} AS mean,
  {round_sql('stddev_samp(y)', 2)} AS std, {round_sql('min(y)', 2)} AS min, {round_sql(quantile_sql('y', '0.25'), 2)} AS q25,
  {round_sql(quantile_sql('y', '0.5'), 2)} AS median, {round_sql(quantile_sql('y', '0.75'), 2)} AS q75, {round_sql('max(y)', 2)} AS max
FROM (SELECT site_id, {_Y} AS y FROM meter_readings) GROUP BY site_id
"""

FIRST_COMPLETE_DAY_SQL = """
WITH r AS (SELECT *, make_date(year, month, day) AS d FROM meter_readings),
f AS (SELECT meter_id, min(d) AS d FROM (SELECT meter_id, d FROM r GROUP BY ALL HAVING count(*) = 11) GROUP BY meter_id)
SELECT meter_id, d AS day, reading_id, hour, minute, output_power FROM r JOIN f USING (meter_id, d)
"""

TIME_PROFILES_SQL = f"""
WITH r AS (SELECT site_id, hour + minute / 60.0 AS h, month::DOUBLE AS m, {_Y} AS y FROM meter_readings)
SELECT site_id, 'hour' AS kind, h AS slot, avg(y) AS mean_power, count(y) AS n FROM r GROUP BY site_id, h
UNION ALL
SELECT site_id, 'month', m, avg(y), count(y) FROM r GROUP BY site_id, m
"""

SITE_MEANS_SQL = f"""
SELECT site_id, {', '.join(round_sql(f'avg({c})', 1) + f' AS {c}' for c in IRRADIANCE)} FROM meter_readings GROUP BY site_id
"""

INDEX_DISTRIBUTION_SQL = f"""
WITH r AS (SELECT {K_SQL_EXPR} AS k FROM meter_readings), l AS (SELECT k, {SKY_LABEL_SQL_EXPR} AS label FROM r)
SELECT count(k) AS n, avg(k) AS mean, stddev_samp(k) AS std, min(k) AS min, max(k) AS max,
  {', '.join(quantile_sql('k', str(p / 100)) + f' AS p{p}' for p in (1, 5, 25, 50, 75, 95, 99))},
  count(*) FILTER (WHERE k IS NULL) AS missing, count(*) FILTER (WHERE isinf(k)) AS infinite,
  count(*) FILTER (WHERE k > 1.5) AS above_1_5,
  count(*) FILTER (WHERE label = 'Clear') / count(*) AS share_clear,
  count(*) FILTER (WHERE label = 'Partly Cloudy') / count(*) AS share_partly,
  count(*) FILTER (WHERE label = 'Overcast') / count(*) AS share_overcast
FROM l
"""

CATEGORY_FREQUENCY_SQL = f"""
WITH c AS (SELECT cloud_type, count(*) AS rows FROM meter_readings GROUP BY cloud_type)
SELECT c.cloud_type, coalesce(d.description, 'Unknown code') AS name, rows,
  {round_sql('100.0 * rows / (SELECT count(*) FROM meter_readings)', 2)} AS pct,
  {round_sql('100.0 * rows / (SELECT count(*) FROM meter_readings)', 2)} < 1 AS rare
FROM c LEFT JOIN cloud_codes d ON d.cloud_code = c.cloud_type
"""

SITE_CROSSTAB_SQL = f"""
WITH r AS (SELECT site_id, cloud_type, {SKY_LABEL_SQL_EXPR} AS sky FROM (SELECT *, {K_SQL_EXPR} AS k FROM meter_readings)),
sites AS (SELECT DISTINCT site_id FROM r),
cv AS (SELECT DISTINCT cloud_type AS v FROM r WHERE cloud_type IS NOT NULL),
sv AS (SELECT unnest(['Clear', 'Partly Cloudy', 'Overcast']) AS v)
SELECT s.site_id, 'cloud_type' AS kind, cv.v::VARCHAR AS value,
  (SELECT count(*) FROM r WHERE r.site_id = s.site_id AND r.cloud_type = cv.v) AS rows
FROM sites s, cv
UNION ALL
SELECT s.site_id, 'sky_class', sv.v, (SELECT count(*) FROM r WHERE r.site_id = s.site_id AND r.sky = sv.v)
FROM sites s, sv
"""

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {round_sql('avg(x)', 2)} AS mean, {round_sql('stddev_samp(x)', 2)} AS std, "
    f"{round_sql('min(x)', 2)}::DOUBLE AS min, {round_sql('max(x)', 2)}::DOUBLE AS max, count(*) FILTER (WHERE x IS NULL) AS missing "
    f"FROM (SELECT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c} END AS x FROM meter_readings)"
    for c in SUMMARY_WEATHER)


def _corr_sql(a: str, b: str) -> str:
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count({b}, {a}) >= 2 AND "
            f"regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN regr_sxy({b}, {a}) / "
            f"sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r, regr_count({b}, {a}) AS n FROM meter_readings")


CORRELATION_MATRIX_SQL = " UNION ALL ".join(_corr_sql(a, b) for a in CORRELATED for b in CORRELATED)

SITE_CORRELATION_SQL = """
SELECT site_id, CASE WHEN regr_count(output_power, ghi) >= 2 AND regr_sxx(output_power, ghi) > 0
  AND regr_syy(output_power, ghi) > 0 THEN regr_sxy(output_power, ghi) /
  sqrt(regr_sxx(output_power, ghi) * regr_syy(output_power, ghi)) END AS r,
  regr_count(output_power, ghi) AS n FROM meter_readings GROUP BY site_id
"""

TARGET_SCALE_RATIOS_SQL = f"""
WITH t AS ({TARGET_SUMMARY_SQL})
SELECT site_id, CASE WHEN mean <> 0 THEN max / mean END AS peak_to_mean,
  max / nullif((SELECT min(max) FROM t), 0) AS vs_smallest, max = (SELECT max(max) FROM t) AS is_largest,
  max = (SELECT min(max) FROM t) AS is_smallest FROM t
"""

REGIME_DISTRIBUTION_SQL = f"""
WITH r AS (SELECT site_id, {_Y} AS y FROM meter_readings),
e AS (SELECT site_id, {quantile_sql('y', '1 / 3')} AS low, {quantile_sql('y', '2 / 3')} AS high FROM r GROUP BY site_id)
SELECT site_id, any_value(low) AS low, any_value(high) AS high,
  count(*) FILTER (WHERE y <= low) AS low_n, count(*) FILTER (WHERE y > low AND y <= high) AS medium_n,
  count(*) FILTER (WHERE y > high) AS high_n
FROM r JOIN e USING (site_id) GROUP BY site_id
"""

AUTOCORRELATION_SQL = f"""
WITH r AS (SELECT meter_id, {_Y} AS y, lag({_Y}, 1) OVER w AS l1, lag({_Y}, 2) OVER w AS l2, lag({_Y}, 6) OVER w AS l6
           FROM meter_readings WINDOW w AS (PARTITION BY meter_id ORDER BY {_TS}, reading_id))
{" UNION ALL ".join(f"SELECT meter_id, {n} AS lag, {round_sql(f'CASE WHEN regr_count(l{n}, y) >= 2 AND regr_sxx(l{n}, y) > 0 AND regr_syy(l{n}, y) > 0 THEN regr_sxy(l{n}, y) / sqrt(regr_sxx(l{n}, y) * regr_syy(l{n}, y)) END', 3)} AS r FROM r GROUP BY meter_id" for n in (1, 2, 6))}
"""

DISTRIBUTION_HISTOGRAM_SQL = f"""
WITH r AS (SELECT site_id, 'output_power' AS variable, {_Y} AS v FROM meter_readings
           UNION ALL SELECT site_id, 'k', {K_SQL_EXPR} FROM meter_readings),
g AS (SELECT site_id, variable, min(v) AS lo, max(v) AS hi, count(*) AS n, (max(v) - min(v)) / 50.0 AS w
      FROM r WHERE v IS NOT NULL GROUP BY ALL),
b AS (SELECT r.site_id, r.variable, CASE WHEN w = 0 THEN 0 ELSE least(floor((v - lo) / w), 49) END::INT AS bin,
             count(*) AS c FROM r JOIN g USING (site_id, variable) WHERE v IS NOT NULL GROUP BY ALL),
grid AS (SELECT g.*, unnest(range(0, 50)) AS bin FROM g)
SELECT grid.site_id, grid.variable, grid.bin::INT AS bin, lo + grid.bin * w AS lo_edge, lo + (grid.bin + 1) * w AS hi_edge,
  coalesce(c, 0) AS count, CASE WHEN w <> 0 THEN coalesce(c, 0) / (n * w) END AS density
FROM grid LEFT JOIN b USING (site_id, variable, bin)
"""

POWER_DENSITY_SQL = f"""
WITH r AS (SELECT site_id, {_Y} AS x FROM meter_readings),
s AS (SELECT site_id, count(x) AS n, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi FROM r GROUP BY site_id
      HAVING count(x) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT s.*, s.s * pow(n::DOUBLE, -0.2) AS h, unnest(range(0, 200)) AS point FROM s)
SELECT g.site_id, point::INT AS point, lo + point * ((hi - lo) / 199.0) AS x,
  sum(exp(-0.5 * pow(((lo + point * ((hi - lo) / 199.0)) - r.x) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN r ON r.site_id = g.site_id AND r.x IS NOT NULL
GROUP BY g.site_id, point, lo, hi, n, h
"""

_VARS = ", ".join(f"{{'variable': '{c}', 'x': CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END}}"
                  for c in SHIFT_VARIABLES)

DOMAIN_SHIFT_SQL = f"""
WITH u AS (SELECT site_id, unnest([{_VARS}]) AS t FROM meter_readings),
m AS (SELECT site_id, t.variable AS variable, avg(t.x) AS mean, stddev_samp(t.x) AS std, var_samp(t.x) AS var
      FROM u GROUP BY ALL)
SELECT t.site_id AS target_site_id, t.variable, s.mean AS source_mean, s.std AS source_std,
  t.mean AS target_mean, t.std AS target_std,
  CASE WHEN sqrt((s.var + t.var) / 2) <> 0 THEN (s.mean - t.mean) / sqrt((s.var + t.var) / 2) END AS shift
FROM m t JOIN m s ON s.variable = t.variable AND s.site_id = 1 WHERE t.site_id <> 1
"""



# Profile tables written by the whole profiling job, in order.
REPORT_TABLES = ["schema_conformance", "source_summary", "column_profile", "sampling_slots",
                 "calendar_coverage", "site_coverage", "target_summary", "time_profiles", "site_means",
                 "index_distribution", "category_frequency", "site_crosstab", "numeric_summary",
                 "correlation_matrix", "site_correlation", "target_scale_ratios", "regime_distribution",
                 "autocorrelation", "distribution_histogram", "range_anomalies"]


def profiling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole profiling job: every profile table written as Parquet, and a listing of them.

    The readings are cached once; every profile reads the same scan, since
    Spark matches each profile's read of the table to the cached plan. The
    canonical multi-site table (each site's longest sheet) is written first.
    """
    from helioframe.plans.quality import range_anomalies
    from helioframe.session import run_folder
    jobs = dict(globals())
    jobs["range_anomalies"] = range_anomalies
    cached = [readings(spark, data_dir).persist(), raw_readings(spark, data_dir).persist()]
    folder = run_folder(spark, "profiling_report")
    listing = []
    try:
        union_sites(spark, data_dir).write.parquet(f"{folder}/canonical_readings")
        listing.append(("canonical_readings", f"{folder}/canonical_readings"))
        for name in REPORT_TABLES:
            jobs[name](spark, data_dir).write.parquet(f"{folder}/{name}")
            listing.append((name, f"{folder}/{name}"))
    finally:
        for df in cached:
            df.unpersist()
    counts = [(name, path, spark.read.parquet(path).count()) for name, path in listing]
    return spark.createDataFrame(counts, "table_name string, path string, rows bigint")
