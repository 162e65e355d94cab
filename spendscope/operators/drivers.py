"""What drives request cost: use, the choice of models, and their prices."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.numeric import merged_money_sums, money_sum, money_sums, money_total, share_or_null

TOKEN_KINDS = ("input_tokens", "output_tokens", "cache_read_tokens", "cache_creation_tokens")


def cost_growth_drivers(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Why daily cost differs between the first and the second half of the days.

    For each practice and model the change is split into growth of all use, a shift of
    use towards or away from it, and dearer or cheaper requests. Fewer than 14 days give
    no rows. Users who aren't in ``staff`` have a null practice.
    """
    per_user = requests.groupBy(F.to_date("timestamp").alias("date"), "user_email", "model").agg(
        F.count(F.lit(1)).alias("requests"), *money_sums("cost_usd", "cost")
    )
    practices = staff.select(F.col("email").alias("user_email"), "practice")
    daily = (
        per_user.join(practices, "user_email", "left")
        .groupBy("date", "practice", "model")
        .agg(F.sum("requests").alias("requests"), *merged_money_sums("cost"))
    )
    # One row for each day.
    days = daily.groupBy("date").agg(F.sum("requests").alias("of_day"))
    days = days.select(
        "date",
        F.row_number().over(Window.orderBy("date")).alias("place"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("days"),
    ).where("days >= 14")
    first = F.floor(F.col("days") / 2)
    halves = days.select("date", (F.col("place") <= first).alias("early"), first.alias("n1"), (F.col("days") - first).alias("n2"))

    def half(early: bool, value: str) -> F.Column:
        return F.when(F.col("early") == early, F.col(value))

    figures = [F.coalesce(F.sum(half(early, "requests")), F.lit(0)).alias(name) for name, early in (("q1", True), ("q2", False))]
    figures += [F.coalesce(money_sum(half(early, "cost")), F.lit(0.0)).alias(name) for name, early in (("s1", True), ("s2", False))]
    figures += [F.max("n1").alias("n1"), F.max("n2").alias("n2")]
    sums = daily.withColumn("cost", money_total("cost")).join(halves, "date").groupBy("practice", "model").agg(*figures)
    whole = Window.partitionBy()
    rates = sums.select(
        "practice",
        "model",
        *[(F.col(f"s{i}") / F.col(f"n{i}")).alias(f"c{i}") for i in (1, 2)],
        *[(F.col(f"q{i}") / F.col(f"n{i}")).alias(f"r{i}") for i in (1, 2)],
        ((F.sum("q2").over(whole) / F.col("n2")) / (F.sum("q1").over(whole) / F.col("n1"))).alias("growth"),
    )
    c1, c2, r1, r2, growth = (F.col(x) for x in ("c1", "c2", "r1", "r2", "growth"))
    new = r1 == 0
    price = F.when(~new, c1 / r1)
    return rates.select(
        "practice",
        "model",
        c1.alias("first_half_daily_cost"),
        c2.alias("second_half_daily_cost"),
        F.when(new, 0.0).otherwise(c1 * (growth - 1)).alias("growth_effect"),
        F.when(new, c2).otherwise((r2 - r1 * growth) * price).alias("mix_effect"),
        F.when(new, 0.0).otherwise(c2 - r2 * price).alias("rate_effect"),
    )


def _solved(rows: list[list[Fraction]]) -> list[Fraction] | None:
    """The solution of linear equations, each given by its factors and its value; None if there isn't exactly one."""
    rows, size = [list(row) for row in rows], len(rows)
    for i in range(size):
        pivot = next((k for k in range(i, size) if rows[k][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(size):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i], strict=True)]
    return [row[-1] for row in rows]


def least_squares_prices(products: list[list[int]], costs: list[float]) -> list[float] | None:
    """Prices, none below 0, that explain costs best; None if the kinds of tokens can't be told apart.

    ``products`` holds the summed products of every two token columns and ``costs`` those
    of each with the cost. The best prices are those of some kinds, fitted without the
    others, for which no other kind would lower the error with a price above 0. With
    exact fractions, exactly one choice qualifies.
    """
    size = len(products)
    values = [Fraction(x) for x in costs]
    exact = [[Fraction(x) for x in row] for row in products]
    if _solved([[*row, value] for row, value in zip(exact, values, strict=True)]) is None:
        return None
    for count in range(size, -1, -1):
        for kinds in combinations(range(size), count):
            found = _solved([[*(exact[i][k] for k in kinds), values[i]] for i in kinds])
            prices = [Fraction(0)] * size
            for kind, price in zip(kinds, found, strict=True):
                prices[kind] = price
            left = [values[i] - sum(exact[i][k] * prices[k] for k in range(size)) for i in range(size)]
            if min(prices) >= 0 and all(left[i] <= 0 for i in range(size) if i not in kinds):
                return [float(price) for price in prices]
    return None


def _priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One small system of equations for each model."""
    size = len(TOKEN_KINDS)
    for batch in batches:
        prices = []
        for products, costs in zip(batch["products"].to_pylist(), batch["costs"].to_pylist(), strict=True):
            whole = [int(x) for x in products]
            prices.append(least_squares_prices([whole[i * size : (i + 1) * size] for i in range(size)], costs))
        yield pa.RecordBatch.from_arrays([batch["model"], pa.array(prices, pa.list_(pa.float64()))], ["model", "prices"])


def model_switch_costs(requests: DataFrame) -> DataFrame:
    """What each model's requests would have cost at the prices of every other model.

    A model's prices per token are those that explain the cost of its own requests best
    (least squares, none below 0). A model whose kinds of tokens can't be told apart has
    no prices. Requests are read once and summed up per model.
    """
    tokens = {kind: F.col(kind).cast("decimal(19,0)") for kind in TOKEN_KINDS}
    sums = requests.groupBy("model").agg(
        F.count(F.lit(1)).alias("request_count"),
        money_sum("cost_usd").alias("total_cost"),
        F.array(*[F.sum(tokens[kind]).cast("double") for kind in TOKEN_KINDS]).alias("tokens"),
        F.array(*[F.sum((tokens[a] * tokens[b]).cast("decimal(38,0)")).cast("string") for a in TOKEN_KINDS for b in TOKEN_KINDS]).alias("products"),
        F.array(*[F.sum(F.col("cost_usd") * F.col(kind)) for kind in TOKEN_KINDS]).alias("costs"),
    )
    priced = sums.select("model", "products", "costs").mapInArrow(_priced, "model string, prices array<double>").where("prices is not null")
    # One row for each model.
    every = priced.agg(F.collect_list(F.struct(F.col("model").alias("other_model"), "prices")).alias("others"))
    rows = sums.select("model", "request_count", "total_cost", "tokens", F.explode(every.scalar()).alias("other"))
    switched = F.aggregate(F.zip_with("tokens", "other.prices", lambda n, price: n * price), F.lit(0.0), lambda total, x: total + x)
    return rows.select("model", "other.other_model", "request_count", "total_cost", switched.alias("switched_cost")).withColumn(
        "saving_pct", 100.0 * share_or_null(F.col("total_cost") - F.col("switched_cost"), "total_cost")
    )
