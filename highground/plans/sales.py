"""Auditing, cleaning and profiling of house sales, and merging of the monthly change files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highground.config import PROPERTY_TYPES
from highground.functions import text
from highground.operators.joins import union_all, union_tagged
from highground.operators.quantiles import QUARTILES, exact_quantiles
from highground.operators.ranking import top_k_per_key
from highground.runtime import run_concurrently, materialise, materialise_with_metrics
from highground.sources import delimited
from highground.sources.inputs import SALE_FIELDS

CLEAN_COLUMNS = (*SALE_FIELDS, "year", "month")
CHANGE_ORDER = ("published_at", "line_id", "file_name")

# Predicates a valid sale must satisfy regardless of record status, keyed by failure reason.
_VALIDATION_RULES = {
    "no_postcode": "postcode IS NOT NULL",
    "unreadable_price": "_amount IS NOT NULL",
    "price_out_of_range": "_amount > 0 AND _amount < 1e15",
    "unreadable_date": "_date IS NOT NULL",
    "not_standard": "ppd_category = 'A'",
}


def _normalise_nulls(raw: DataFrame) -> DataFrame:
    return raw.withColumns({name: text.null_if_missing(name) for name in SALE_FIELDS})


def _validate_sales(raw: DataFrame) -> DataFrame:
    """Cast and normalise every row, setting ``sound`` if it passes validation, regardless of record status."""
    # A generator is evaluated once per row, whereas filters would each repeat the parsing.
    parsed = F.stack(
        F.lit(1), text.parse_decimal("price"), text.parse_timestamp("date_of_transfer")
    )
    typed_columns = {
        "sound": F.expr(" AND ".join(_VALIDATION_RULES.values())),
        "price": F.expr("try_cast(_amount AS bigint)"),
        "date_of_transfer": F.expr("_date"),
        "postcode": text.normalise_code("postcode"),
        "property_type": text.normalise_code("property_type"),
        "town_city": text.title_case("town_city"),
        "county": text.title_case("county"),
        "year": F.year("_date"),
        "month": F.month("_date"),
    }
    return _normalise_nulls(
        raw.select("*", parsed.alias("_amount", "_date"))
    ).withColumns(typed_columns)


def clean(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the standard, newly added sales that have a postcode, a positive price and a valid date.

    Supports streaming DataFrames and needs no shuffle. Rows are not deduplicated.
    """
    standard_sales = raw.filter("ppd_category = 'A' AND record_status = 'A'")
    return (
        _validate_sales(standard_sales)
        .filter("sound")
        .selectExpr(*CLEAN_COLUMNS, *keep)
    )


def _is_well_formed_sql(raw: DataFrame) -> str:
    """Return a SQL predicate that excludes malformed lines. Only rows parsed from CSV can be malformed."""
    return "well_formed" if "well_formed" in raw.columns else "true"


def count_drop_reasons(raw: DataFrame) -> DataFrame:
    """Count the rows that cleaning keeps and drops per file, attributing each drop to the first failed rule."""
    rules = (
        {"malformed_line": _is_well_formed_sql(raw)}
        | _VALIDATION_RULES
        | {"not_an_addition": "record_status = 'A'"}
    )
    when_clauses = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'" for reason, rule in rules.items()
    )
    outcome = F.expr(f"CASE {when_clauses} ELSE 'kept' END AS outcome")
    return (
        _validate_sales(raw)
        .groupBy("source_file", outcome)
        .agg(F.expr("count(*) AS row_count"))
    )


def quality_counters(raw: DataFrame) -> list[Column]:
    """Build aggregates that count skipped CSV lines, well-formed records and their data quality failures."""
    conditions = {
        "rows_in": F.lit(True),
        "null_price": F.isnull(text.null_if_missing("price")),
        "null_postcode": F.isnull(text.null_if_missing("postcode")),
        "null_date": F.isnull(text.null_if_missing("date_of_transfer")),
        "zero_price": text.parse_decimal("price") == 0,
        "bad_property_type": F.expr(
            f"coalesce(property_type, '') NOT IN {PROPERTY_TYPES}"
        ),
    }
    well_formed = F.expr(_is_well_formed_sql(raw))
    skipped = (
        [F.count_if(~well_formed).alias("lines_skipped")]
        if "well_formed" in raw.columns
        else []
    )
    return skipped + [
        F.count_if(F.when(well_formed, cond)).alias(name)
        for name, cond in conditions.items()
    ]


def quality_metrics(raw: DataFrame, batch_col: str = "source_file") -> DataFrame:
    return raw.groupBy(batch_col).agg(*quality_counters(raw))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into raw sales, with ``well_formed`` false for lines that should be skipped."""
    return delimited.split_lines(lines, SALE_FIELDS)


def audit_files(parsed: DataFrame) -> DataFrame:
    """Count lines read and skipped per ``file_name``, with quality counters for the well-formed rows."""
    return parsed.groupBy("file_name").agg(
        F.expr("count(*) AS lines_read"), *quality_counters(parsed)
    )


def ingest_summary(audit: DataFrame, sales: DataFrame) -> DataFrame:
    """Summarise the input, output and dropped row counts and the output's coverage in a single row."""
    output_stats = sales.selectExpr(
        "count(*) AS rows_out",
        "date(min(date_of_transfer)) AS first_date",
        "date(max(date_of_transfer)) AS last_date",
        "count(DISTINCT postcode) AS postcodes",
        "count(DISTINCT town_city) AS towns",
    )
    rows_in = audit.selectExpr("coalesce(sum(rows_in), 0)").scalar()
    return output_stats.withColumn("rows_in", rows_in).selectExpr(
        "rows_in",
        "rows_out",
        "rows_in - rows_out AS rows_dropped",
        "try_divide(100 * (rows_in - rows_out), rows_in) AS dropped_pct",
        "* EXCEPT (rows_in, rows_out)",
    )


def filter_trailing_years(df: DataFrame, years_back: int = 10) -> DataFrame:
    """Keep rows from the latest ``year`` and the preceding ``years_back`` years."""
    return df.filter(
        F.col("year") >= df.selectExpr(f"max(year) - {years_back}").scalar()
    )


def _profile_prices(price_counts: DataFrame) -> DataFrame:
    """Build the price and yearly profile sections from the ``count`` of sales per year and price."""
    price_counts, metrics = materialise_with_metrics(
        price_counts,
        sales="coalesce(sum(count), 0)",
        mean="coalesce(sum(count * double(price)) / sum(count), 0)",
    )
    summary_stats = price_counts.selectExpr(
        f"{metrics['sales']}D AS count",
        "sum(count * double(price)) / sum(count) AS mean",
        f"sqrt(try_divide(sum(count * pow(price - {metrics['mean']}D, 2)), sum(count) - 1)) AS std",
        "min(price) AS min",
        "max(price) AS max",
    )
    # Emit each price twice: under its own year, and under a null year for the overall quartiles.
    exploded = price_counts.selectExpr(
        "explode(array(year, NULL)) AS year", "price", "count"
    )
    quartiles = materialise(
        exact_quantiles(exploded, ["year"], "price", QUARTILES, "sales", weight="count")
    )
    overall = quartiles.filter("year IS NULL").selectExpr(
        *(f"max({name}) AS {name}" for name in QUARTILES)
    )
    yearly = quartiles.filter("year IS NOT NULL")
    return union_tagged(
        "section",
        price=_unpivot_metrics(summary_stats).union(_unpivot_metrics(overall)),
        median_by_year=_select_metrics(yearly, "year", "p50"),
        recent_sales=_select_metrics(filter_trailing_years(yearly), "year", "sales"),
    )


def _profile_categories(sales: DataFrame, max_towns: int) -> DataFrame:
    """Build the property type, town and postcode profile sections in a single pass over the sales."""
    keys = ("property_type", "town_city", "postcode")
    counts = materialise(
        sales.groupingSets([[key] for key in keys], *keys).agg(
            F.expr("count(*) AS sales"),
            F.expr("count(transaction_id) AS identified"),
            F.expr("grouping(postcode) = 0 AS by_postcode"),
        )
    )
    top_towns = (
        counts.filter("town_city IS NOT NULL")
        .orderBy(F.desc("identified"), "town_city")
        .limit(max_towns)
    )
    coverage = (
        counts.filter("by_postcode")
        .withColumn("district", text.postcode_district("postcode"))
        .selectExpr(
            "count(postcode) AS postcodes",
            "coalesce(sum(if(postcode IS NULL, sales, 0)), 0) AS missing_postcodes",
            "count(DISTINCT district) AS districts",
        )
    )
    return union_tagged(
        "section",
        property_type=_select_metrics(
            counts.filter("property_type IS NOT NULL"), "property_type", "sales"
        ),
        top_towns=_select_metrics(top_towns, "town_city", "identified"),
        coverage=_unpivot_metrics(coverage),
    )


def _select_metrics(df: DataFrame, item_col: str, value_col: str) -> DataFrame:
    return df.selectExpr(
        f"string({item_col}) AS item", f"double({value_col}) AS figure"
    )


def _unpivot_metrics(df: DataFrame) -> DataFrame:
    return _select_metrics(df.unpivot([], None, "name", "value"), "name", "value")


def profile_sales(sales: DataFrame, max_towns: int = 20) -> DataFrame:
    """Compute summary statistics of cleaned sales in two scans, as ``section``, ``item`` and ``figure`` rows."""
    price_counts = sales.groupBy("year", "price").count()
    return union_all(
        run_concurrently(
            sales.sparkSession,
            lambda: _profile_prices(price_counts),
            lambda: _profile_categories(sales, max_towns),
        )
    )


def parse_change_records(lines: DataFrame) -> DataFrame:
    """Parse the inserts, updates and deletes in the monthly files into the cleaned sales schema.

    ``active`` is false for deletes and for records that fail validation.
    """
    records = parse_lines(lines).filter(
        "transaction_id IS NOT NULL AND record_status IN ('A', 'C', 'D')"
    )
    active_sql = "(sound AND record_status != 'D') <=> true AS active"
    return _validate_sales(records).selectExpr(
        *CLEAN_COLUMNS, *CHANGE_ORDER, active_sql
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the most recently published record for each transaction, regardless of arrival order."""
    newest_first = [F.desc(name) for name in CHANGE_ORDER]
    return top_k_per_key(changes, ["transaction_id"], newest_first, 1, "_age").drop(
        "_age"
    )


def filter_newer_changes(changes: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep the changes published after every ``existing`` record for the same transaction."""
    version = f"struct({', '.join(CHANGE_ORDER)})"
    existing_versions = existing.join(changes, "transaction_id", "semi").selectExpr(
        "transaction_id AS id", f"{version} AS rival"
    )
    return changes.join(
        existing_versions, F.expr(f"transaction_id = id AND {version} <= rival"), "anti"
    )


def apply_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the sales, recording each upserted row's source file in ``updated_by``."""
    upserts = (
        latest_changes(changes).filter("active").withColumn("record_status", F.lit("A"))
    )
    # Salt null transaction IDs to avoid skew: they never match, but would all be shuffled to one task.
    salt = F.expr(
        "if(transaction_id IS NULL, xxhash64(date_of_transfer, price, postcode), 0)"
    )
    sales, changes = (df.withColumn("lane", salt) for df in (sales, changes))
    return (
        sales.join(changes, ["transaction_id", "lane"], "anti")
        .drop("lane")
        .unionByName(
            upserts.selectExpr(*CLEAN_COLUMNS, "file_name AS updated_by"),
            allowMissingColumns=True,
        )
    )
