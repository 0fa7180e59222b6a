"""KPIs over the cleaned logs, connections and payments.

A "connexion" is any log row, regardless of event or status. The simple aggregations also support
streaming DataFrames.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.numeric import sum_money
from barlake.functions.times import hour_bucket
from barlake.operators.ranking import (
    count_by,
    get_most_frequent,
    get_top_k_per_group,
    get_top_k,
)

TOP_K = 10
HEATMAP_SIZE = 15


def user_activity(logs: DataFrame) -> DataFrame:
    """Count log rows per user."""
    return count_by(logs, "user_id", name="nb_connexions")


def ip_activity(network: DataFrame) -> DataFrame:
    """Count connections per source IP."""
    return count_by(network, "src_ip")


def ip_port_counts(network: DataFrame) -> DataFrame:
    """Count connections per source IP and port."""
    return count_by(network, "src_ip", "port")


def hourly_traffic(logs: DataFrame) -> DataFrame:
    """Count log rows per calendar hour. Empty hours are omitted; null timestamps form one group."""
    time = F.col("log_time")
    # Group by date and hour so the label is formatted once per hour instead of once per row.
    hourly = logs.groupBy(time.cast("date").alias("day"), F.hour(time).alias("hour"))
    counts = hourly.agg(
        hour_bucket(F.min(time)).alias("heure"), F.count("*").alias("nb_connexions")
    )
    return counts.drop("day", "hour")


def payment_summary(payments: DataFrame, *group_cols: str) -> DataFrame:
    """Count and sum payments by payment mode and any additional ``group_cols``."""
    return payments.groupBy(*group_cols, "payment_mode").agg(
        F.count("*").alias("nb"), sum_money(F.col("amount")).alias("total")
    )


def top_users(logs: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most active users."""
    return get_top_k(user_activity(logs), "nb_connexions", "user_id", k)


def top_source_ips(network: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` source IPs by connection count."""
    return get_top_k(ip_activity(network), "nb", "src_ip", k)


def top_ports(network: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` ports by connection count."""
    return get_most_frequent(network, "port", k)


def daily_top_users(logs: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most active users per day, excluding rows with a null timestamp."""
    dated_logs = logs.withColumn("log_day", F.col("log_time").cast("date")).dropna(
        subset="log_day"
    )
    counts = count_by(dated_logs, "log_day", "user_id", name="nb_connexions")
    return get_top_k_per_group(counts, "log_day", "nb_connexions", "user_id", k)


def top_ports_per_source(network: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` ports per source IP, with their share of that IP's connections.

    Windows run over pre-aggregated counts, so even the busiest IP has at most one row per port.
    """
    share = F.col("nb") / F.sum("nb").over(Window.partitionBy("src_ip"))
    shares = ip_port_counts(network).withColumn("nb_share", share)
    return get_top_k_per_group(shares, "src_ip", "nb", "port", k)


def top_marginals(
    pair_counts: DataFrame, key: str, k: int = TOP_K, name: str = "nb"
) -> DataFrame:
    """Return the top ``k`` IPs or ports by total connections, from ``ip_port_counts`` output."""
    return get_top_k(
        pair_counts.groupBy(key).agg(F.sum("nb").alias(name)), name, key, k
    )


def keep_top_keys(pair_counts: DataFrame, k: int = HEATMAP_SIZE) -> DataFrame:
    """Filter pair counts to the top ``k`` source IPs and the top ``k`` ports.

    IPs and ports are ranked independently by their totals, which are added as ``ip_total`` and
    ``port_total``. Only the top ``k`` rows of each are broadcast. ``pair_counts`` is read three
    times, so materialize it first.
    """
    ips = top_marginals(pair_counts.dropna(subset="src_ip"), "src_ip", k, "ip_total")
    ports = top_marginals(pair_counts, "port", k, "port_total")
    top_ip_pairs = pair_counts.join(F.broadcast(ips.drop("place")), "src_ip")
    return top_ip_pairs.join(F.broadcast(ports.drop("place")), "port")


def ip_port_heatmap(pair_counts: DataFrame, k: int = HEATMAP_SIZE) -> DataFrame:
    """Return heatmap cells for the top source IPs and ports, filling missing pairs with 0.

    Expects materialized ``ip_port_counts`` output. A top IP with no connections to any top port is
    omitted, and vice versa, so there may be fewer than ``k * k`` cells.
    """
    cell_key = F.struct("src_ip", "port")
    matrix = keep_top_keys(pair_counts, k).agg(
        F.collect_set(F.struct("src_ip", "ip_total")).alias("addresses"),
        F.collect_set(F.struct("port", "port_total")).alias("ports"),
        F.map_from_entries(F.collect_list(F.struct(cell_key, "nb"))).alias("counts"),
    )
    cell_count = F.zeroifnull(F.try_element_at("counts", cell_key)).alias("nb")
    return (
        matrix.select(F.inline("addresses"), "ports", "counts")
        .select("*", F.inline("ports"))
        .select("src_ip", "port", cell_count, "ip_total", "port_total")
    )


def heatmap_matrix(cells: DataFrame) -> DataFrame:
    """Pivot the heatmap to one row per source IP and one ``port_<n>`` column per port.

    The pivot evaluates ``cells`` once to find the distinct ports, so materialize it first.
    """
    pivoted = cells.groupBy("src_ip").pivot("port").sum("nb").fillna(0)
    return pivoted.toDF("src_ip", *(f"port_{port}" for port in pivoted.columns[1:]))
