"""Validate a backlog of runs in order, so that each run's accepted prices update the next run's baseline."""

import functools
import itertools
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
)

from shelfpulse.functions.arrow import map_values
from shelfpulse.functions.numbers import cents, parse_number, parse_price
from shelfpulse.functions.text import canonical_store_id
from shelfpulse.functions.zscore import OutlierRule, compute_baseline
from shelfpulse.operators.baselines import (
    MAX_ENTRIES_PER_TASK,
    build_price_histogram,
    summarize_histogram,
)
from shelfpulse.operators.guardrails import OUTLIER, PASSED, Guardrails
from shelfpulse.operators.keyed import first_per_key, lookup, split_skewed_keys
from shelfpulse.operators.records import filter_to_run_range
from shelfpulse.sources.scratch import materialize

_STORE_KEY = ["platform_name", "store_id"]


def _prepare_candidates(
    items: DataFrame, history: DataFrame, guardrails: Guardrails
) -> DataFrame:
    """Return each distinct item with its row-level ``fault``, or its price and the stored price it would replace."""
    stored_prices = filter_to_run_range(history, items).select(
        col("observed_at").alias("run_ts"),
        *_STORE_KEY,
        "product_id",
        cents("discount_price").alias("replaces"),
    )
    is_valid = isnull("fault")
    return (
        items.withColumns(
            {
                "price": parse_number("discount_price"),
                "rounded": parse_price("discount_price"),
            }
        )
        .withColumn("fault", guardrails.fault(col("price")))
        .select(
            "item_id",
            "run_ts",
            unix_micros("run_ts").alias("run"),
            "platform_name",
            canonical_store_id().alias("store_id"),
            "product_id",
            "fault",
            when(is_valid, col("price")).alias("price"),
            when(is_valid, cents("rounded")).alias("cents"),
        )
        .distinct()
        .join(stored_prices, ["run_ts", *_STORE_KEY, "product_id"], "left")
    )


def _replay_product(
    rule: OutlierRule, prices: list[int], counts: list[int], *fields: list
) -> list[tuple]:
    """Replay one product's candidates, returning the outlier flag and baseline price count for each."""
    histogram = Counter(dict(zip(prices, counts)))
    results = []
    for _, candidates in itertools.groupby(
        zip(*fields), key=lambda candidate: candidate[0]
    ):
        baseline = compute_baseline(histogram)
        is_outlier = rule.against(*baseline)
        accepted_stores = set()
        for _, platform, store, price, price_cents, replaced_cents in candidates:
            outlier = price is not None and is_outlier(price)
            results.append((outlier, baseline[0]))
            if (
                price is not None
                and not outlier
                and (platform, store) not in accepted_stores
            ):
                accepted_stores.add((platform, store))
                histogram[price_cents] += 1
                if replaced_cents is not None:
                    histogram[replaced_cents] -= 1
    return results


def _replay_in_tasks(entries: DataFrame, rule: OutlierRule) -> DataFrame:
    fields = ["run", *_STORE_KEY, "price", "cents", "replaces"]
    candidate = when(
        isnotnull("item_id"), struct("run_ts", "item_id", "fault", *fields)
    )
    products = entries.groupBy("product_id").agg(
        collect_list(when(isnull("item_id"), struct("cents", "n"))).alias("prices"),
        sort_array(collect_list(candidate)).alias("offers"),
    )
    outcomes = map_values(
        functools.partial(_replay_product, rule),
        "array<struct<outlier:boolean,price_count:bigint>>",
        "prices.cents",
        "prices.n",
        *(f"offers.{name}" for name in fields),
    )
    validated = products.withColumn("outcomes", outcomes).select(
        inline(arrays_zip("offers", "outcomes"))
    )
    return validated.select("offers.*", "outcomes.*")


def _replay_in_jobs(entries: DataFrame, rule: OutlierRule) -> DataFrame:
    candidates = entries.filter(isnotnull("item_id"))
    histogram = entries.filter(isnull("item_id")).select("product_id", "cents", "n")
    run_results = []
    for (run,) in sorted(candidates.select("run").distinct().collect()):
        with_baselines = lookup(
            candidates.filter(col("run") == run),
            summarize_histogram(histogram),
            ["product_id"],
        )
        run_results.append(
            materialize(
                with_baselines.withColumn("outlier", rule.flags(col("price"))),
                "replayed-run",
            )
        )
        accepted = first_per_key(
            run_results[-1].filter("fault IS NULL AND NOT outlier"),
            ["product_id", *_STORE_KEY],
            "item_id",
        )
        increments = accepted.select("product_id", "cents", lit(1))
        decrements = accepted.filter(isnotnull("replaces")).select(
            "product_id", "replaces", lit(-1)
        )
        merged = (
            histogram.union(increments)
            .union(decrements)
            .groupBy("product_id", "cents")
            .agg(F.sum("n").alias("n"))
        )
        histogram = materialize(merged, "replayed-prices")
    return functools.reduce(DataFrame.union, run_results)


def replay_backlog(
    items: DataFrame,
    history: DataFrame,
    guardrails: Guardrails = Guardrails(),
    max_per_task: int = MAX_ENTRIES_PER_TASK,
) -> DataFrame:
    """Compute each item's ``reason`` and ``history_count`` as if every run had been loaded on its own day.

    Only products with a valid item before their last run need replaying; the others are validated against
    the history alone. A product with at most ``max_per_task`` items and distinct prices is replayed in one
    task, costing one shuffle regardless of the number of runs. Skewed products take one distributed step per run.
    """
    rule = guardrails.outliers
    candidates = materialize(
        _prepare_candidates(items.filter(isnotnull("product_id")), history, guardrails),
        "offers",
    )
    needs_replay = F.min(when(isnull("fault"), col("run"))) < F.max("run")
    replay_flags = candidates.groupBy("product_id").agg(
        needs_replay.eqNullSafe(True).alias("replayed")
    )
    histogram = build_price_histogram(history.filter(isnotnull("discount_price"))).join(
        replay_flags, "product_id"
    )
    histogram = materialize(histogram, "price-counts")
    candidates = lookup(candidates, replay_flags, ["product_id"])

    non_replayed = lookup(
        candidates.filter("NOT replayed"),
        summarize_histogram(histogram.filter("NOT replayed")),
        ["product_id"],
    )
    entries = candidates.unionByName(histogram, allowMissingColumns=True).filter(
        "replayed"
    )
    non_skewed, skewed = split_skewed_keys(entries, "product_id", max_per_task)
    flagged_dfs = [
        non_replayed.withColumn("outlier", rule.flags(col("price"))),
        _replay_in_tasks(non_skewed, rule),
    ]
    if skewed is not None and not skewed.filter(isnotnull("item_id")).isEmpty():
        flagged_dfs.append(_replay_in_jobs(skewed, rule))
    reason = coalesce("fault", when(col("outlier"), OUTLIER).otherwise(PASSED)).alias(
        "reason"
    )
    history_count = coalesce("price_count", lit(0)).alias("history_count")
    results = [
        df.select("item_id", "run_ts", reason, history_count) for df in flagged_dfs
    ]

    validation_error = guardrails.fault(parse_number("discount_price"))
    missing_product_id = items.filter(isnull("product_id")).select(
        "item_id", "run_ts", validation_error, lit(0)
    )
    return functools.reduce(DataFrame.union, [*results, missing_product_id.distinct()])
