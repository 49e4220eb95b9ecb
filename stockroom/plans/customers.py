"""Customer dimension jobs: cleaning loads, the current-row merge, identity
clusters, shared contacts and registration cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions import dates, money, text
from stockroom.operators.cleaning import clean_customers
from stockroom.operators.dedup import latest_per_key
from stockroom.operators.graph import connected_components
from stockroom.plans.sales import loaded_sales
from stockroom.session import run_folder
from stockroom.sources.tables import RawTables
from stockroom.warehouse.sinks import Warehouse

CUSTOMER_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "company",
    "email",
    "phone",
    "registration_date",
    "city",
    "state",
    "country",
    "postal_code",
    "updated_at",
]


def customer_documents(docs: DataFrame) -> DataFrame:
    """Customer documents without the document store's own id."""
    return docs.drop("doc_id")


def load_customers(docs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Clean customer documents and append them to ``dim_customer``.

    The document id is dropped first, so copies of one document dedupe.
    Returns the rows written.
    """
    cleaned = clean_customers(customer_documents(docs)).select(*CUSTOMER_COLUMNS)
    return warehouse.append(cleaned, "dim_customer")


def customer_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    return load_customers(RawTables(spark, source_dir).customer_docs, warehouse)


def latest_documents(docs: DataFrame) -> DataFrame:
    """Latest document per customer_id: greatest updated_at, then doc_id."""
    return latest_per_key(docs.where(F.col("customer_id").isNotNull()), ["customer_id"], ["updated_at", "doc_id"])


def clean_current_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean chosen customer rows: NULL email or phone become '', phones keep
    their digits, registration_date becomes a timestamp."""
    cleaned = rows.withColumns(
        {
            "email": F.coalesce(F.col("email"), F.lit("")),
            "phone": text.digits_only(F.coalesce(F.col("phone"), F.lit(""))),
            "registration_date": dates.flexible_timestamp("registration_date"),
        }
    )
    return cleaned.select(*CUSTOMER_COLUMNS, *keep)


def upsert_customers(docs: DataFrame) -> DataFrame:
    """Current customer rows: the latest document of each customer, cleaned."""
    return clean_current_rows(latest_documents(docs))


def merge_customers(docs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge documents into ``dim_customer`` by customer_id.

    The stored row of a customer is replaced when a newer document arrives
    (greater updated_at, then doc_id), so merging the same documents again,
    or in any order over several runs, leaves the same table.
    """
    versioned = latest_documents(docs).withColumn("_version", F.struct("updated_at", "doc_id"))
    incoming = clean_current_rows(versioned, keep=("_version",))
    return warehouse.merge_latest(
        incoming,
        "dim_customer",
        key=["customer_id"],
        version="_version",
        finish=lambda current: current.select(*CUSTOMER_COLUMNS),
    )


def customer_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    return merge_customers(RawTables(spark, source_dir).customer_docs, warehouse)


def customer_history(docs: DataFrame) -> DataFrame:
    """Every version of each customer's details, with the time it was valid.

    A document starts a new version when any cleaned detail differs from the
    document before it. An unknown updated_at comes before all others; of
    documents with the same updated_at the greatest doc_id counts.
    """
    known = docs.where(F.col("customer_id").isNotNull())
    cleaned = clean_current_rows(latest_per_key(known, ["customer_id", "updated_at"], ["doc_id"]))
    details = [c for c in CUSTOMER_COLUMNS if c not in ("customer_id", "updated_at")]
    in_order = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("updated_at"))
    changed = ~F.struct(*details).eqNullSafe(F.lag(F.struct(*details)).over(in_order))
    versions = cleaned.withColumn("_changed", changed).where("_changed").withColumn("version", F.row_number().over(in_order))
    return versions.select(
        "customer_id",
        "version",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(in_order).alias("valid_to"),
        F.lead("version").over(in_order).isNull().alias("is_current"),
        *details,
    )


def customer_history_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    return warehouse.overwrite(customer_history(RawTables(spark, source_dir).customer_docs), "dim_customer_history")


# ------------------------------------------------------------ identity links


def contact_tokens(customers: DataFrame) -> DataFrame:
    """(customer_id, token) pairs for normalized emails and cleaned phones."""
    email = text.normalized_email("email")
    phone = F.when(F.col("phone") != "", F.col("phone"))
    tokens = customers.select(
        "customer_id",
        F.explode(
            F.array(
                F.when(email.isNotNull(), F.concat(F.lit("e:"), email)),
                F.when(phone.isNotNull(), F.concat(F.lit("p:"), phone)),
            )
        ).alias("token"),
    )
    return tokens.where(F.col("token").isNotNull()).distinct()


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Connected components of customers linked by a shared email or phone.

    cluster_id is the smallest customer_id in the cluster.
    """
    nodes = customers.select("customer_id").distinct()
    labels = connected_components(nodes, contact_tokens(customers), node="customer_id", token="token")
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )


def customer_identity_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_identity_clusters(upsert_customers(RawTables(spark, source_dir).customer_docs))


def customer_contact_duplicates(customers: DataFrame) -> DataFrame:
    """Normalized emails held by two or more customers."""
    email = text.normalized_email("email")
    pairs = customers.select(email.alias("email"), "customer_id").where(
        F.col("email").isNotNull() & F.col("customer_id").isNotNull()
    )
    # Distinct (email, id) pairs first: the per-email lists only hold ids of
    # emails that are actually shared, each id once.
    return (
        pairs.distinct()
        .groupBy("email")
        .agg(F.sort_array(F.collect_list("customer_id")).alias("customer_ids"), F.count("*").alias("customer_count"))
        .where(F.col("customer_count") >= 2)
    )


def customer_contact_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_contact_duplicates(upsert_customers(RawTables(spark, source_dir).customer_docs))


# ------------------------------------------------------------------- cohorts


def customer_cohorts(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Buyers and revenue by registration month and purchase month."""
    members = customers.where(F.col("registration_date").isNotNull()).select(
        "customer_id", dates.month_start("registration_date").alias("cohort_month")
    )
    sizes = members.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    activity = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.trunc("sale_day", "month").alias("activity_month"))
        .agg(F.count("*").alias("n"), F.sum("total_amount").alias("revenue"))
    )
    per_cell = (
        members.join(activity, "customer_id")
        .groupBy("cohort_month", "activity_month")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("n").cast("bigint").alias("transactions"),
            F.sum("revenue").cast(money.SUM_TYPE).alias("revenue"),
        )
    )
    return per_cell.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month", F.col("cohort_size").cast("bigint"), "buyers", "transactions", "revenue"
    )


def customer_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return customer_cohorts(upsert_customers(raw.customer_docs), loaded_sales(raw.sales_feed))
