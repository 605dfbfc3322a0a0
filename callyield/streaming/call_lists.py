"""Incrementally update the daily call lists as prospect profiles arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.functions.decisions import round_metric
from callyield.functions.times import truncate_to_date
from callyield.models.store import load_trees
from callyield.operators.ranking import first_per_group, top_n_per_group
from callyield.plans.scoring import LIST_SIZE, call_priority_order
from callyield.scratch import cached
from callyield.sources.incremental import KeyedTable
from callyield.sources.outputs import OutputFolder
from callyield.streaming.runner import read_stream, run

_LIST_SCHEMA = "list_day date, position int, customer_id bigint, prospect_id bigint, probability double"


def stream_daily_call_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Maintain the top ``size`` customers per day by score. Late profiles count toward their ``listed_at`` date.

    The lists are the only state required: the score cutoff never decreases, so an evicted customer can re-enter only
    with a higher-ranked profile. Each batch rewrites the lists for the days it contains.
    """
    folder = OutputFolder(spark, output_dir)
    model = load_trees(spark, model_dir or data_dir)
    profiles = read_stream(spark, data_dir, "prospects").where(
        "customer_id IS NOT NULL AND listed_at IS NOT NULL"
    )
    scored_df = model.score(profiles).select(
        truncate_to_date("listed_at").alias("list_day"),
        "customer_id",
        "prospect_id",
        round_metric("probability").alias("probability"),
    )
    call_lists = KeyedTable(
        folder, "daily_call_lists", _LIST_SCHEMA, ["list_day", "position"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_top_customers_per_day(batch_df, size)) as candidates_df:
            stored_df = call_lists.read().join(candidates_df, "list_day", "left_semi")
            call_lists.merge(
                _top_customers_per_day(
                    candidates_df.unionByName(stored_df).drop("position"), size
                ),
                batch_id,
            )

    run(scored_df, folder, write_batch)
    return call_lists.read()


def _top_customers_per_day(scored_df: DataFrame, size: int) -> DataFrame:
    customers = first_per_group(
        scored_df, ["list_day", "customer_id"], [F.desc("probability"), "prospect_id"]
    )
    return top_n_per_group(customers, ["list_day"], call_priority_order(), size)
