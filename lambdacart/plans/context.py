"""Inputs of one run and the relations derived from them, built lazily.

Each property is a lazy DataFrame; nothing runs until a job writes or collects, except
that ``summaries`` is written when first used.
The cleaned log is the root of most relations; the batch refresh writes it once
and rebuilds the rest from the written table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lambdacart.config import DEFAULT_WINDOW, BehaviorWindow, new_workspace, prepare_session
from lambdacart.operators import category as cat_ops
from lambdacart.operators import live as live_ops
from lambdacart.operators import metrics, scoring
from lambdacart.operators.joins import broadcast_if_small, fits_broadcast
from lambdacart.operators.cleaning import clean_behavior, cleaned_from_groups
from lambdacart.schemas import COUNTERS
from lambdacart.sources.tables import Warehouse, read_input


class Context:
    def __init__(self, spark: SparkSession, data_dir: str, window: BehaviorWindow = DEFAULT_WINDOW,
                 cleaned: DataFrame | None = None, input_format: str = "parquet"):
        self.spark = prepare_session(spark)
        self.data_dir = data_dir
        self.window = window
        self.input_format = input_format
        if cleaned is not None:
            self.__dict__["cleaned"] = self.__dict__["cleaned_by_user"] = cleaned

    @classmethod
    def from_warehouse(cls, spark: SparkSession, data_dir: str, warehouse_root: str,
                       window: BehaviorWindow = DEFAULT_WINDOW) -> "Context":
        """A context whose cleaned and enriched logs are the tables a batch refresh
        wrote under ``warehouse_root``, so reports never re-clean the raw files."""
        ctx = cls(spark, data_dir, window)
        groups = spark.read.parquet(f"{warehouse_root.rstrip('/')}/user_behavior_groups")
        ctx.__dict__["cleaned"] = ctx.__dict__["cleaned_by_user"] = cleaned_from_groups(groups)
        ctx.__dict__["enriched"] = spark.read.parquet(
            f"{warehouse_root.rstrip('/')}/category_behavior").drop("day")
        ctx.__dict__["category_map"] = spark.read.parquet(f"{warehouse_root.rstrip('/')}/category_id_desc")
        return ctx

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name, self.input_format)

    @cached_property
    def raw_behavior(self) -> DataFrame:
        return self.table("behavior_log")

    @cached_property
    def category(self) -> DataFrame:
        return self.table("category")

    @cached_property
    def cleaned(self) -> DataFrame:
        return clean_behavior(self.raw_behavior, self.window)

    @cached_property
    def cleaned_by_user(self) -> DataFrame:
        """The rows of ``cleaned``, for sums per user."""
        return clean_behavior(self.raw_behavior, self.window, by_user=True)

    @cached_property
    def category_map(self) -> DataFrame:
        return cat_ops.category_map(self.category)

    @cached_property
    def broadcast_category_map(self) -> bool:
        """Measured once per run: whether the category map is small enough to broadcast."""
        return fits_broadcast(self.category_map)

    @cached_property
    def enriched(self) -> DataFrame:
        return cat_ops.enrich_with_category(self.cleaned, self.category_map,
                                            broadcast=self.broadcast_category_map)

    @cached_property
    def category_names(self) -> DataFrame:
        """The category names of the enriched log; repeats in the log do not matter for them."""
        codes = self.cleaned.select("category_id").distinct()
        return codes.join(self.category_map, "category_id").select("category_desc").distinct()

    @cached_property
    def category_counts(self) -> DataFrame:
        return metrics.category_behavior_counts(self.enriched)

    @cached_property
    def user_counts(self) -> DataFrame:
        return metrics.user_behavior_counts(self.cleaned)

    @cached_property
    def recency_frequency(self) -> DataFrame:
        return scoring.recency_frequency(self.enriched, self.window)

    @cached_property
    def scores(self) -> DataFrame:
        return scoring.rf_scores(self.recency_frequency)

    @cached_property
    def summaries(self) -> DataFrame:
        """Counters per user and per category name, from one pass over the log. Written at
        first use, because ranks and scores read the users several times."""
        side = broadcast_if_small(self.category_map, label="category map",
                                  decision=self.broadcast_category_map)
        wh = Warehouse(self.spark, new_workspace(self.spark, "summaries"))
        return wh.write_table(scoring.summaries(self.cleaned_by_user, side, self.window), "summaries", partition_by=["scope"])

    @cached_property
    def user_summary(self) -> DataFrame:
        return self.summaries.where("scope = 'user'").select("user_id", *COUNTERS, "R", "F")

    @cached_property
    def category_summary(self) -> DataFrame:
        """The rows of ``category_counts``, for jobs that need the users' summary too."""
        return self.summaries.where("scope = 'category'").select("category_desc", *COUNTERS)

    @cached_property
    def profile(self) -> DataFrame:
        """Buyers' counters and scores, from the one-pass per-user summary."""
        return scoring.profile_from_summary(self.user_summary, "inner")

    @cached_property
    def profile_all(self) -> DataFrame:
        return scoring.profile_from_summary(self.user_summary, "left")

    # Live side, evaluated in batch over the topic table.

    @cached_property
    def live_messages(self) -> DataFrame:
        return live_ops.dedupe_messages(self.table("live_events"))

    @cached_property
    def live_outcomes(self) -> DataFrame:
        side = broadcast_if_small(self.category_map, label="category map",
                                  decision=self.broadcast_category_map)
        parsed = live_ops.parse_events(self.live_messages)
        return live_ops.event_status(live_ops.resolve_category(parsed, side))

    @cached_property
    def live_applied(self) -> DataFrame:
        return self.live_outcomes.where("outcome = 'applied'")

    @cached_property
    def live_totals(self) -> DataFrame:
        """Live increments per (scope, key) over the whole topic table; what the
        speed layer's deltas add up to."""
        return live_ops.event_deltas(self.live_applied)
