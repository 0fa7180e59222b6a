"""Publish the network and payments dashboard datasets for use by any visualization tool."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import activity, feeds
from barlake.operators.frames import union_with_label
from barlake.operators.profiling import count_nulls
from barlake.plans.datalake import kpi_tables
from barlake.session import run_concurrently
from barlake.sources.scratch import materialize
from barlake.sources.tables import publish, publish_all, read_feeds


def run_dashboard(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Overwrite the datasets for all ten tabs under ``output`` from the raw tables in ``source``.

    The tabs are the five KPIs, the heatmap and null counts for each feed. Returns the published
    heatmap and null counts as ``(tab, label, port, nb)``.
    """
    raw = read_feeds(spark, source)
    clean_tables = feeds.build_clean_tables(raw)
    # The network tab uses raw rows because cleaning drops those with a null port or byte count.
    tables_to_profile = {
        "nulls_logs": clean_tables["logs"],
        "nulls_network": raw["network_logs"],
        "nulls_clients": clean_tables["client"],
        "nulls_transactions": clean_tables["transactions"].withColumnRenamed(
            "tx_time", "tx_date"
        ),
    }
    null_counts = {
        tab: count_nulls(df).select("column_name", "n_nulls")
        for tab, df in tables_to_profile.items()
    }
    pairs = store_pair_counts(clean_tables["network_log"])
    network_kpis = {
        "kpi_top_ip": activity.top_marginals(pairs, "src_ip"),
        "kpi_top_ports": activity.top_marginals(pairs, "port"),
    }
    tasks = [
        partial(publish_heatmap, pairs, output),
        partial(
            publish_all,
            spark,
            kpi_tables(clean_tables) | network_kpis | null_counts,
            output,
        ),
    ]
    heatmap, published = run_concurrently(spark, tasks)
    tabs = {
        "heatmap": heatmap["heatmap"].select(
            F.col("src_ip").alias("label"), "port", "nb"
        ),
        **{tab: published[tab].toDF("label", "nb") for tab in null_counts},
    }
    return union_with_label(tabs, "tab")


def store_pair_counts(connections: DataFrame) -> DataFrame:
    """Materialize connection counts by source IP and port, so all network charts share one scan."""
    return materialize(activity.ip_port_counts(connections), "pair-counts")


def publish_heatmap(pairs: DataFrame, output: str) -> dict[str, DataFrame]:
    """Overwrite ``heatmap`` (one row per cell) and ``heatmap_matrix``; return both as published."""
    cells = publish(activity.ip_port_heatmap(pairs), f"{output}/heatmap")
    matrix = publish(activity.heatmap_matrix(cells), f"{output}/heatmap_matrix")
    return {"heatmap": cells, "heatmap_matrix": matrix}
