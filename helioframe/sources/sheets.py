"""Export sheets: names, headers and the choice of one sheet per site.

Readings arrive in export sheets named like ``<Site> 5hr-daily 'YY-'YY #n``
(long exports) or ``<Site> 3yr 'YY-'YY`` (short exports that repeat part of
a long one). Sheet-level tables are small (one row per sheet), so they are
computed from distinct names and joined back to the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column titles of an export, in order.
EXPECTED_HEADER = ["Year", "Month", "Day", "Hour", "Minute", "DHI", "DNI", "GHI", "Clearsky DHI",
                   "Clearsky DNI", "Clearsky GHI", "Cloud Type", "Dew Point", "Solar Zenith Angle",
                   "Surface Albedo", "Wind Speed", "Precipitable Water", "Wind Direction",
                   "Relative Humidity", "Temperature", "Pressure", "Output Power"]
# Titles a sheet must have to be loadable.
REQUIRED_TITLES = ["Year", "Month", "Day", "Hour", "Minute", "GHI", "Clearsky GHI", "Cloud Type",
                   "Output Power"]
# A two-digit year mark: an apostrophe followed by two digits.
YEAR_MARK = r"'(\d{2})"


def parse_source_name(name: str = "source_name") -> dict:
    """City token and year range of a sheet name.

    city is the first blank-separated token, lower-cased; with exactly two
    year marks the years are 2000 + each, otherwise both are NULL.
    """
    trimmed = F.trim(F.col(name))
    marks = F.regexp_extract_all(trimmed, F.lit(YEAR_MARK), 1)
    two = F.size(marks) == 2
    year_from = F.when(two, F.lit(2000) + marks[0].cast("int"))
    year_to = F.when(two, F.lit(2000) + marks[1].cast("int"))
    return {
        "city": F.lower(F.substring_index(trimmed, " ", 1)),
        "year_from": year_from.cast("int"),
        "year_to": year_to.cast("int"),
        "span_years": (year_to - year_from + 1).cast("int"),
    }


def parsed_names(df: DataFrame, name: str = "source_name") -> DataFrame:
    """One row per distinct name with its parsed parts."""
    parts = parse_source_name(name)
    return df.select(name).distinct().select(name, *[v.alias(k) for k, v in parts.items()])


def chosen_sheets(readings: DataFrame, site: str = "site_id") -> DataFrame:
    """Per site, the sheet with the longest year span; ties to the greatest name.

    An unknown span counts as 0. Works on the distinct (site, sheet) pairs,
    a table as small as the list of sheets.
    """
    pairs = readings.select(site, "source_name").distinct()
    span = F.coalesce(parse_source_name()["span_years"], F.lit(0))
    pairs = pairs.withColumn("span_years", span)
    best = pairs.groupBy(site).agg(
        F.max_by(F.struct("source_name", "span_years"),
                 F.struct("span_years", "source_name")).alias("_b"))
    return best.select(site, "_b.source_name", "_b.span_years")


def select_site_sheets(readings: DataFrame, site: str = "site_id") -> DataFrame:
    """Readings of each site's chosen sheet, with the sheet's span."""
    return readings.join(chosen_sheets(readings, site), [site, "source_name"])


def header_conformance(files: DataFrame) -> DataFrame:
    """Missing and extra titles per file, and whether the file can load."""
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    expected = F.array(*[F.lit(t) for t in EXPECTED_HEADER])
    required = F.array(*[F.lit(t) for t in REQUIRED_TITLES])
    loads = F.forall(required, lambda t: F.array_contains(header, t))
    diffs = F.concat(
        F.transform(F.array_except(expected, header),
                    lambda t: F.struct(F.lit("missing").alias("kind"), t.alias("title"))),
        F.transform(F.array_except(header, expected),
                    lambda t: F.struct(F.lit("extra").alias("kind"), t.alias("title"))))
    return (files.select("file_id", "source_name", loads.alias("loads_ok"),
                         F.explode(diffs).alias("_d"))
            .select("file_id", "source_name", "_d.kind", "_d.title", "loads_ok"))


def loadable_sources(files: DataFrame) -> DataFrame:
    """Sheet names with at least one file whose header has every required title (trimmed)."""
    header = F.transform(F.coalesce(F.col("header"), F.array().cast("array<string>")),
                         lambda t: F.trim(t))
    ok = F.forall(F.array(*[F.lit(t) for t in REQUIRED_TITLES]),
                  lambda t: F.array_contains(header, t))
    return files.filter(ok).select("source_name").distinct()
