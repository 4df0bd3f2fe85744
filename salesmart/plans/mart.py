"""The sales-mart build: clean, join and enrich the four extracts.

The repaired extract and the joined (not yet enriched) sales are each
written once as Parquet tables in the cluster's shared checkpoint folder:
the repaired extract feeds both the clean sales and the quarantine, and the
enrichment needs two global statistics (amount quartiles, product mean
rates) besides the rows, so without them the text repair, deduplication and
joins would run several times. The written tables also cut the lineage that
a lost executor would otherwise replay.

``published_mart`` keeps the finished tables under a signature of their input
files, so later sessions report on them without building them again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.labels import month_name
from salesmart.operators.clean import (clean_branches, clean_cities,
                                       clean_customers, clean_sales, prepare_sales,
                                       rejected_sales)
from salesmart.operators.enrich import (amount_quartiles, band_amount,
                                        calendar_parts, classify_product,
                                        product_rate_means, rate_differential)
from salesmart.operators.joins import denormalize
from salesmart.session import checkpoint_root, remove_scratch, scratch_path, small_splits
from salesmart.sources.files import child_dirs, input_signature, is_complete
from salesmart.sources.tables import SOURCE_NAMES, Sources, read_sources

SALE_COLUMNS = ("line_no", "loaded_at", "customer_id", "sale_date", "product",
                "amount", "profit", "rate", "branch_id")
JOINED_COLUMNS = SALE_COLUMNS + ("segment", "strategic", "city_id", "city",
                                 "department", "region", "branch", "manager")
FACT_COLUMNS = JOINED_COLUMNS + ("product_type", "amount_band", "rate_diff",
                                 "year", "month", "quarter", "week")
CUSTOMER_COLUMNS = ("customer_id", "segment", "strategic", "city_id", "line_no")
CITY_COLUMNS = ("city_id", "city", "department", "region", "line_no")
BRANCH_COLUMNS = ("branch_id", "branch", "branch_city_id", "manager", "line_no")


@dataclass(frozen=True)
class SalesMart:
    """The fact, the three clean dimensions, the rejected sales lines with their
    reasons, and the rows read and kept. A published mart has a ``folder``."""

    fact: DataFrame
    customers: DataFrame
    cities: DataFrame
    branches: DataFrame
    rejected: DataFrame
    row_counts: DataFrame
    folder: str | None = None

    def tables(self) -> dict[str, DataFrame]:
        """The tables under their published names."""
        return {"hechos_ventas": self.fact, "dim_clientes": self.customers,
                "dim_ciudades": self.cities, "dim_sucursales": self.branches}


def materialize(df: DataFrame, purpose: str = "stage", work: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back.

    It goes into the folder ``work``, or else into a fresh folder of the shared
    checkpoint storage.

    This cuts the lineage like a reliable checkpoint, but runs the plan once
    (a checkpoint computes it again to write it) and the table read back keeps
    column pruning and filter push-down.
    """
    path = f"{work}/{purpose}" if work else scratch_path(df.sparkSession, purpose)
    with small_splits(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def with_statistics(joined: DataFrame, quartiles: DataFrame, means: DataFrame) -> DataFrame:
    """Add product type, amount band, rate differential and calendar parts.

    ``quartiles`` is one row (q1, q3); ``means`` holds the mean rate per product.
    """
    out = rate_differential(band_amount(classify_product(joined), quartiles), means)
    return calendar_parts(out).select(*FACT_COLUMNS)


def enrich_fact(joined: DataFrame, work: str | None = None) -> DataFrame:
    """``with_statistics`` with those of the rows themselves."""
    means = materialize(product_rate_means(joined), "product-means", work)
    return with_statistics(joined, amount_quartiles(joined), means)


def build_sales_mart(sources: Sources, work: str | None = None) -> SalesMart:
    """Clean, join and enrich the four extracts into the sales mart.

    The mart reads intermediate tables in the folder ``work``.
    """
    customers = clean_customers(sources.customers).select(*CUSTOMER_COLUMNS)
    cities = clean_cities(sources.cities).select(*CITY_COLUMNS)
    branches = clean_branches(sources.branches).select(*BRANCH_COLUMNS)
    # The repaired extract feeds both the clean sales and the quarantine.
    prepared = materialize(prepare_sales(sources.sales), "repaired-sales", work)
    joined = denormalize(clean_sales(None, prepared), customers, cities, branches)
    joined = materialize(joined.select(*JOINED_COLUMNS), "joined-sales", work)
    fact = enrich_fact(joined, work)
    return SalesMart(fact, customers, cities, branches, rejected_sales(None, prepared, joined),
                     source_row_counts(sources, fact, customers, cities, branches))


def with_month_names(fact: DataFrame) -> DataFrame:
    """The fact as the report layer reads it: plus the Spanish month name."""
    return fact.withColumn("month_name", month_name(F.col("month")))


def filter_fact(fact: DataFrame, years=None, regions=None, segments=None,
                product_types=None) -> DataFrame:
    """Keep rows whose year, region, segment and product type are in the lists.

    ``None`` means every non-null value of the column; an empty list keeps no
    rows. Matching is exact.
    """
    cond = F.lit(True)
    for column, chosen in (("year", years), ("region", regions),
                           ("segment", segments), ("product_type", product_types)):
        if chosen is None:
            cond = cond & F.col(column).isNotNull()
        elif len(chosen) == 0:
            cond = F.lit(False)
        else:
            cond = cond & F.col(column).isin(*chosen)
    return fact.where(cond)


def source_row_counts(sources: Sources, fact: DataFrame, customers: DataFrame,
                      cities: DataFrame, branches: DataFrame) -> DataFrame:
    """Rows read per source and kept after cleaning, plus the fact's rows.

    The fact has one row per clean sale.
    """
    def rows(name: str, read: DataFrame, kept: DataFrame) -> DataFrame:
        r = read.agg(F.count(F.lit(1)).alias("rows_read"))
        k = kept.agg(F.count(F.lit(1)).alias("rows_kept"))
        return r.crossJoin(k).select(F.lit(name).alias("table_name"), "rows_read", "rows_kept")

    kept = dict(zip(SOURCE_NAMES, (fact, customers, cities, branches)))
    out = rows("fact", fact, fact)
    for name, read in sources.by_name().items():
        out = out.unionByName(rows(name, read, kept[name]))
    return out


# The tables of a published mart. The row counts are written last, so their
# commit marker shows that the whole mart is there.
_TABLES = ("fact", "customers", "cities", "branches", "rejected", "row_counts")


def published_mart(spark: SparkSession, folder: str, fmt: str = "parquet",
                   extra_inputs: tuple[str, ...] = (), read=read_sources) -> SalesMart:
    """The sales mart of the extracts in ``folder``, built only when their files changed.

    It lives in the shared checkpoint folder, under a signature of the input
    files and the library version; any session opens it there. A build that
    stopped part-way has no commit marker and is never read. ``read`` gives the
    sources when they aren't just the four extracts, and ``extra_inputs`` names
    the further tables that it reads.
    """
    from salesmart import __version__
    paths = [f"{folder.rstrip('/')}/{n}.{fmt}" for n in (*SOURCE_NAMES, *extra_inputs)]
    root = f"{checkpoint_root(spark)}/salesmart-mart/{input_signature(spark, paths, __version__)}"
    runs = [r for r in child_dirs(spark, root) if is_complete(spark, f"{root}/{r}/{_TABLES[-1]}")]
    run = f"{root}/{runs[0] if runs else uuid.uuid4().hex}"
    if not runs:
        sources = read(spark, folder, fmt)
        work = scratch_path(spark, "build")
        built = build_sales_mart(sources, work)
        with small_splits(spark):
            for name in _TABLES[:-1]:
                # The fact is partitioned by year, so a report on some years reads only those.
                getattr(built, name).write.partitionBy(*["year"] * (name == "fact")).parquet(f"{run}/{name}")
        kept = [spark.read.parquet(f"{run}/{name}") for name in _TABLES[:4]]
        source_row_counts(sources, *kept).coalesce(1).write.parquet(f"{run}/{_TABLES[-1]}")
        remove_scratch(spark, work)
    tables = {name: spark.read.parquet(f"{run}/{name}") for name in _TABLES}
    return SalesMart(**tables | {"fact": tables["fact"].select(*FACT_COLUMNS)}, folder=run)


def beside_mart(mart: SalesMart, name: str, build) -> DataFrame:
    """The table ``name`` beside a published mart, made by ``build(mart)`` if it isn't there yet."""
    spark = mart.fact.sparkSession
    done = [d for d in child_dirs(spark, mart.folder) if d.startswith(f"{name}-") and is_complete(spark, f"{mart.folder}/{d}")]
    path = f"{mart.folder}/{done[0] if done else f'{name}-{uuid.uuid4().hex}'}"
    if not done:
        build(mart).write.parquet(path)
    return spark.read.parquet(path)
