"""Lead consolidation: align differently headed lead sheets to one master table.

A manifest lists the sources (campaign name, location of a CSV sheet,
position).  Each sheet is read as text with its first row as the header.
Columns are matched to the target header by exact name; unknown and blank
headers are dropped; the first six target positions are derived from the
row: submission date text, month, year, campaign, first name and surnames.
Every remaining gap is empty text.  The master table is rewritten in full.

Only the manifest and the header lines are read on the driver; lead rows
stay in executors, stacked with ``unionByName`` and written in one job.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import store

DATE_COLUMN = "SubmittedOn"
NAME_COLUMN = "Nombre"
DERIVED = 6  # date, month, year, campaign, first name, surnames


# ---------------------------------------------------------------- column rules

def _leading_int(text: Column) -> Column:
    """The integer a leading run of digits spells (``'07x'`` gives ``'7'``), or NULL."""
    digits = F.regexp_extract(text, r"^\s*([+-]?\d+)", 1)
    return F.when(digits != "", digits.cast("bigint").cast("string"))


def date_parts(submitted: Column) -> tuple[Column, Column, Column]:
    """``(date text, month, year)`` from slash (``7/4/2020 13:05``) or dash (``2020-08-09T...``) text.

    Slash form when the first ``/`` comes after the first character: the
    text before the first space, the integer before the first ``/``, and
    the integer in the first four characters of the third ``/`` part.  Dash
    form when the first ``-`` comes after the first character: the first
    ten characters, the integer of characters 6-7 and of characters 1-4.
    Otherwise all three are NULL.  Unparsable parts are NULL.
    """
    slash = F.instr(submitted, "/") > 1
    dash = F.instr(submitted, "-") > 1
    third = F.get(F.split(submitted, "/"), 2)
    date = (F.when(slash, F.substring_index(submitted, " ", 1))
            .when(dash, F.substring(submitted, 1, 10)))
    month = (F.when(slash, _leading_int(F.substring_index(submitted, "/", 1)))
             .when(dash, _leading_int(F.substring(submitted, 6, 2))))
    year = (F.when(slash, _leading_int(F.substring(third, 1, 4)))
            .when(dash, _leading_int(F.substring(submitted, 1, 4))))
    return date, month, year


def name_parts(full: Column) -> tuple[Column, Column]:
    """``(first name, surnames)``: text before the first space, and all text after it.

    A one-word name fills both.
    """
    first = F.substring_index(full, " ", 1)
    pos = F.instr(full, " ")
    rest = F.when(pos > 0, F.substring(full, pos + 1, F.length(full))).otherwise(full)
    return first, rest


def lead_date_parts(leads: DataFrame, column: str = DATE_COLUMN) -> DataFrame:
    date, month, year = date_parts(F.col(column))
    return leads.withColumn("date", date).withColumn("month", month).withColumn("year", year)


def lead_name_split(leads: DataFrame, column: str = NAME_COLUMN) -> DataFrame:
    first, rest = name_parts(F.col(column))
    return leads.withColumn("first_name", first).withColumn("surnames", rest)


# ---------------------------------------------------------------- sources

def parse_header(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line)))


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The header row of a sheet (one line read on the driver)."""
    first = spark.read.text(path).where("trim(value) <> ''").limit(1).collect()
    return parse_header(first[0][0]) if first else []


def read_sheet(spark: SparkSession, path: str | Sequence[str], header: Sequence[str]) -> DataFrame:
    """Every cell of one or more sheets sharing ``header`` as text.

    Blank header columns are dropped and duplicate names rejected.  The
    reader's own column names stand in for the header by position, so
    columns bind to the given header even where the reader would rename them.
    Cells may hold quotation marks, doubled as spreadsheets write them, and line
    breaks; files with such cells can't be split, so keep large sheets in many files.
    """
    named = [h for h in header if h.strip() != ""]
    if len(set(named)) != len(named):
        raise ValueError(f"duplicate column names in {path}: {named}")
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(paths)
    positions = [i for i, h in enumerate(header) if h.strip() != ""]
    return df.select(*[F.col(f"`{df.columns[i]}`").alias(header[i]) for i in positions],
                     F.col("_metadata.file_path").alias("_file"))


def read_target_header(spark: SparkSession, path: str) -> list[str]:
    """The master table's column names and order, taken from a template sheet's header row."""
    return read_header(spark, path)


def read_manifest(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """``(campaign, location)`` pairs in manifest order; rows without a campaign are skipped.

    The manifest is a small control table with columns ``position,
    campaign, location``.
    """
    rows = (spark.read.option("header", True).csv(path)
            .select(F.col("position").cast("int").alias("position"), "campaign", "location")
            .orderBy("position").collect())
    return [(r.campaign, r.location) for r in rows if r.campaign and r.campaign.strip()]


def tag_and_align(sheet: DataFrame, campaign: str | Column, target: Sequence[str]) -> DataFrame:
    """Place a sheet's columns under the target header and derive the first six positions."""
    if DATE_COLUMN not in sheet.columns or NAME_COLUMN not in sheet.columns:
        raise ValueError(f"sheet of {campaign!r} lacks {DATE_COLUMN} or {NAME_COLUMN}")
    submitted = F.col(DATE_COLUMN)
    dated = (F.instr(submitted, "/") > 1) | (F.instr(submitted, "-") > 1)
    parts = date_parts(submitted)
    first, rest = name_parts(F.col(NAME_COLUMN))
    copied = [F.col(f"`{c}`") if c in sheet.columns else F.lit(None).cast("string") for c in target]
    derived = [F.when(F.coalesce(dated, F.lit(False)), F.coalesce(p, F.lit(""))).otherwise(copied[i])
               for i, p in enumerate(parts)]
    derived += [F.lit(campaign) if isinstance(campaign, str) else campaign, first, rest]
    cols = derived + copied[DERIVED:]
    return sheet.select(*[F.coalesce(c.cast("string"), F.lit("")).alias(name) for c, name in zip(cols, target)])


def stack_sources(frames: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Stack differently headed sheets by column name, tag each row with its campaign, keep repeats.

    Missing cells become empty text.
    """
    tagged = [df.drop("_file").withColumn("campaign", F.lit(c)) for c, df in frames]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.fillna("")


SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _plain_path(location: str) -> str:
    """A location's path without scheme, host and trailing slash."""
    return re.sub("/+", "/", re.sub(SCHEME, "", location)).rstrip("/")


def tag_sources(sheet: DataFrame, sources: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``_campaign``: that of the manifest entry that names the row's file or the folder it lies in."""
    campaigns: dict[str, str] = {}
    for campaign, location in sources:
        campaigns.setdefault(_plain_path(location), campaign)
    listed = sheet.sparkSession.createDataFrame(list(campaigns.items()), "_location string, _campaign string")
    # The reader reports paths percent-encoded, with a plus sign for itself.
    path = F.url_decode(F.replace(F.regexp_replace("_file", SCHEME, ""), F.lit("+"), F.lit("%2B")))
    by_file = listed.toDF("_path", "_of_file")
    by_folder = listed.toDF("_folder", "_of_folder")
    rows = sheet.withColumn("_path", path).withColumn("_folder", F.regexp_replace("_path", "/[^/]*$", ""))
    return (rows.join(by_file, "_path", "left").join(by_folder, "_folder", "left")
            .withColumn("_campaign", F.coalesce("_of_file", "_of_folder"))
            .drop("_path", "_folder", "_of_file", "_of_folder"))


def read_sources(spark: SparkSession, sources: Sequence[tuple[str, str]]) -> list[tuple[list[str], DataFrame]]:
    """Read the manifest's sheets with one CSV scan per distinct header.

    Each row gets ``_campaign`` from the manifest entry whose location holds
    its file.  Returns ``(header, rows)`` per header group; headers
    are validated here, before anything is written.
    """
    groups: dict[tuple[str, ...], list[tuple[str, str]]] = {}
    for campaign, location in sources:
        groups.setdefault(tuple(read_header(spark, location)), []).append((campaign, location))
    out = []
    for header, members in groups.items():
        sheet = read_sheet(spark, [location for _, location in members], list(header))
        out.append((list(header), tag_sources(sheet, members)))
    return out


def consolidate_leads(spark: SparkSession, manifest_path: str, target_header: Sequence[str],
                      out_path: str) -> DataFrame:
    """Align every source of the manifest to ``target_header`` and rewrite the master table.

    Sheets sharing a header are read in one scan.  All headers are validated
    before anything is written, so a bad sheet leaves the previous master
    table in place.
    """
    if len(target_header) < DERIVED:
        raise ValueError("the target header needs at least six columns")
    parts = [tag_and_align(rows, F.col("_campaign"), target_header)
             for _, rows in read_sources(spark, read_manifest(spark, manifest_path))]
    master = parts[0]
    for part in parts[1:]:
        master = master.unionByName(part)
    store.overwrite(master, out_path)
    return store.read_back(spark, out_path, target_header)


def lead_records(leads: DataFrame) -> DataFrame:
    """Rows of the master table from leads with ``lead_id``, ``submitted_on``, ``campaign`` and ``full_name``.

    Date and name are taken apart; whatever is missing is empty text.
    """
    _, month, year = date_parts(F.col("submitted_on"))
    first, rest = name_parts(F.col("full_name"))
    texts = {"submitted_on": F.col("submitted_on"), "month": month, "year": year, "campaign": F.col("campaign"), "first_name": first, "surnames": rest}
    return leads.select("lead_id", *[F.coalesce(c, F.lit("")).alias(name) for name, c in texts.items()])


def append_new_leads(leads: DataFrame, path: str) -> None:
    """Add the leads of a delivery that the master table at ``path`` doesn't hold yet, by ``lead_id``."""
    store.append_new(lead_records(leads), path, ["lead_id"])
