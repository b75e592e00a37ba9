"""Return probabilities learned from past sales: of open items, and of products with few sales.

Both models are fitted on grouped counts, so what they iterate over grows with the variety of products and
customers, not with the number of sales.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counts of items, and how many products have each.
Histogram = tuple[np.ndarray, np.ndarray]
RISK_FEATURES = ("product_category", "brand", "customer_country", "gender")
#: Grouped rows that one task reads in each step of a fit. A fit takes many short steps, so it needs few tasks.
FIT_ROWS = 100_000


def return_risk_scores(fact: DataFrame, features: Sequence[str] = RISK_FEATURES, penalty: float = 0.0005) -> DataFrame:
    """Every open item (shipped or processing) with its probability of being returned.

    A logistic regression with one weight per value of each feature, NULL being a value, learned from the
    complete and returned items. ``penalty`` times the sum of squared weights is added to the mean loss, so rare values stay close to
    the average; a value that no finished item has weighs nothing. If all finished items came back the probability is 1, if none did it
    is 0, and without any it is NULL.

    Equal items are counted together first. The fit (L-BFGS, its gradients summed by Spark's tasks) then
    reads two weighted rows per combination of features; only the weights reach the driver.
    """
    named = {f: F.coalesce(F.concat(F.lit("="), F.col(f)), F.lit("NULL")).alias(f"_{f}") for f in features}
    status = F.col("order_item_status")
    finished = fact.where(status.isin("Complete", "Returned")).groupBy(*named.values()).agg(
        F.count_if(status == "Returned").alias("1"), F.count_if(status == "Complete").alias("0")
    )
    rows = finished.select(*[f"_{f}" for f in features], F.explode(F.create_map(F.lit(1.0), F.col("1"), F.lit(0.0), F.col("0"))).alias("label", "n"))
    rows = rows.where("n > 0").withColumn("n", F.col("n").cast("double")).persist()
    under_way = fact.where(status.isin("Shipped", "Processing")).select("order_item_id", "order_id", "user_id", *named.values())
    keys = ["order_item_id", "order_id", "user_id"]
    try:
        outcomes = dict(rows.groupBy("label").count().collect())
        if len(outcomes) < 2:
            certain = F.lit(next(iter(outcomes), None)).cast("double")
            return under_way.select(*keys, certain.alias("return_probability"))
        index, one_hot = [f"_i_{f}" for f in features], [f"_v_{f}" for f in features]
        model = Pipeline(stages=[
            StringIndexer(inputCols=[f"_{f}" for f in features], outputCols=index, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=index, outputCols=one_hot, dropLast=False),
            VectorAssembler(inputCols=one_hot, outputCol="features"),
            LogisticRegression(weightCol="n", regParam=2 * penalty, standardization=False, maxIter=1000, tol=1e-12),
        ]).fit(rows.repartition(math.ceil(sum(outcomes.values()) / FIT_ROWS)))
    finally:
        rows.unpersist()
    return model.transform(under_way).select(*keys, vector_to_array("probability")[1].alias("return_probability"))


def log_rising(x: float, m: np.ndarray) -> np.ndarray:
    """log of x (x + 1) ... (x + m - 1), for each m, by Stirling's series.

    Small x are first raised to 20 or more, where the series is exact to the last digits.
    """
    steps = max(0, math.ceil(20 - x))
    y = x + steps
    rest = lambda z: 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    total = (y - 0.5) * np.log1p(m / y) + m * np.log(y + m) - m + rest(y + m) - rest(y)
    return total - sum((np.log1p(m / (x + i)) for i in range(steps)), np.zeros(len(m)))


def _highest(f: Callable[[float], float], low: float, high: float) -> float:
    """Where a function with one peak is highest, by golden sections."""
    ratio = (math.sqrt(5) - 1) / 2
    a, b = high - ratio * (high - low), low + ratio * (high - low)
    fa, fb = f(a), f(b)
    while high - low > 1e-7:
        if fa > fb:
            high, b, fb = b, a, fa
            a = high - ratio * (high - low)
            fa = f(a)
        else:
            low, a, fa = a, b, fb
            b = low + ratio * (high - low)
            fb = f(b)
    return (low + high) / 2


def fit_beta(returned: Histogram, kept: Histogram, sold: Histogram) -> tuple[float, float]:
    """The beta distribution that best explains how many of each product's items were returned.

    Each histogram says how many products have each count of items. For a given a + b the likelihood has one
    peak; the best a + b, from 0.01 to 100,000, is found on a grid and then refined. On ties it is the largest.
    """
    def likelihood(total: float, odds: float) -> float:
        a = total / (1 + math.exp(-odds))
        b = total / (1 + math.exp(odds))
        return sum(sign * float(n @ log_rising(x, m)) for sign, x, (m, n) in ((1, a, returned), (1, b, kept), (-1, total, sold)))

    def best_odds(total: float) -> float:
        return _highest(lambda odds: likelihood(total, odds), -30, 30)

    profile = lambda size: likelihood(math.exp(size), best_odds(math.exp(size)))
    low, high = math.log(0.01), math.log(100_000)
    grid = np.linspace(high, low, 48)
    values = [profile(size) for size in grid]
    i = next(i for i, v in enumerate(values) if v >= max(values) - 1e-9)
    size = _highest(profile, grid[min(i + 1, len(grid) - 1)], grid[max(i - 1, 0)])
    total = math.exp(size if profile(size) > values[i] + 1e-9 else grid[i])
    a = total / (1 + math.exp(-best_odds(total)))
    return a, total - a


def fair_sku_rates(fact: DataFrame) -> DataFrame:
    """Every product with a return rate that is fair to small samples.

    A product with three sales and one return has not shown that a third of it comes back. Its true rate
    is taken as drawn from a beta distribution common to the catalogue, fitted to all products
    (``fit_beta``); the fair rate is the mean of what the product's own returns leave open. It lies between its own rate
    and the typical one, nearer to its own the more it sold.

    The fit needs only how many products share each count. Distinct counts add up to at most all sales, so among N sales
    there are fewer than the square root of 2 N of them.
    """
    products = fact.where("product_id IS NOT NULL").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_items"), F.count_if("is_returned").alias("total_returns")
    )
    kinds = {"returned": F.col("total_returns"), "kept": F.col("total_items") - F.col("total_returns"), "sold": F.col("total_items")}
    entries = F.explode(F.create_map(*[x for kind, n in kinds.items() for x in (F.lit(kind), n)])).alias("kind", "n")
    rows = products.select(entries).groupBy("kind", "n").count().where("n > 0").collect()
    histograms = {kind: np.array([(r.n, r["count"]) for r in rows if r.kind == kind], float).reshape(-1, 2).T for kind in kinds}
    if histograms["returned"].size and histograms["kept"].size:
        a, b = fit_beta(*histograms.values())
        rate = 100 * (F.col("total_returns") + a) / (F.col("total_items") + (a + b))
    else:
        rate = F.lit(100.0 if histograms["returned"].size else 0.0)
    return products.withColumn("fair_rate_pct", rate).orderBy(F.desc("fair_rate_pct"), "product_id")
