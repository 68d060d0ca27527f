"""The price of every listing at its market's next collection run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gondola.operators.history import LISTING_KEY, ORDER, priced_offers

# How many of the latest prices a forecast may look at. One price repeats it;
# more of them see through offers that last a run or two.
MEMORIES = (1, 3, 5, 7)


def run_prices(offers: DataFrame) -> DataFrame:
    """The newest price of each listing in each run."""
    newest = F.max_by(F.col("price").cast("double"), F.struct(*ORDER)).alias("price")
    return priced_offers(offers).groupBy(*LISTING_KEY, "run_id").agg(newest)


def _central(prices: Column) -> Column:
    """The one of these prices from which the others are least far in relative terms."""
    def distance(guess: Column) -> Column:
        return F.aggregate(prices, F.lit(0.0), lambda total, p: total + F.abs(guess - p) / p)

    return F.array_min(F.transform(prices, lambda p: F.struct(distance(p).alias("distance"), p.alias("price"))))["price"]


def _guesses(latest: Column) -> Column:
    """One forecast per memory from the latest prices, newest last."""
    return F.array(*(_central(F.slice(latest, -F.least(F.size(latest), F.lit(m)), m)) for m in MEMORIES))


def forecast_prices(offers: DataFrame) -> DataFrame:
    """The expected price of every listing in the run after its market's last one.

    A forecast is the most central of the listing's latest prices. How many of
    them to look at is learned: every price so far is forecast from those
    before it, and the memory with the least mean relative error is taken.
    Offers are first reduced to one price per listing and run.
    """
    prices = run_prices(offers)
    by_run = Window.partitionBy(*LISTING_KEY).orderBy("run_id")
    before = prices.select("price", F.collect_list("price").over(by_run.rowsBetween(-max(MEMORIES), -1)).alias("latest"))
    tried = before.where(F.size("latest") > 0).withColumn("guesses", _guesses(F.col("latest")))
    errors = tried.agg(*(F.avg(F.abs(F.col("guesses")[i] - F.col("price")) / F.col("price")).alias(f"e{i}") for i in range(len(MEMORIES))))
    # Rounded, so that the order in which errors are added cannot change the choice.
    best = errors.select(F.array_min(F.array(*(
        F.struct(F.round(f"e{i}", 9).alias("error"), F.lit(i).alias("i")) for i in range(len(MEMORIES))))) ["i"]).scalar()
    last = prices.groupBy(*LISTING_KEY).agg(F.array_sort(F.collect_list(F.struct("run_id", "price")))["price"].alias("latest"))
    return last.select(*LISTING_KEY, _guesses(F.col("latest"))[F.coalesce(best, F.lit(0))].alias("forecast"))


def withheld_error(offers: DataFrame) -> DataFrame:
    """How far forecasts of each market's last run are off, beside repeating the last price.

    The last run is withheld from the forecast. ``listings`` counts those that
    occur both in it and before; without any, both errors are null.
    """
    priced = priced_offers(offers)
    last_runs = priced.groupBy("market").agg(F.max("run_id").alias("last_run"))
    dealt = priced.join(last_runs, "market")
    known = dealt.where(F.col("run_id") < F.col("last_run"))
    true = run_prices(dealt.where(F.col("run_id") == F.col("last_run"))).select(*LISTING_KEY, "price")
    repeated = known.groupBy(*LISTING_KEY).agg(F.max_by(F.col("price").cast("double"), F.struct(*ORDER)).alias("repeated"))
    both = true.join(forecast_prices(known), LISTING_KEY).join(repeated, LISTING_KEY)
    return both.agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.abs(F.col("forecast") - F.col("price")) / F.col("price")).alias("forecast_error"),
        F.avg(F.abs(F.col("repeated") - F.col("price")) / F.col("price")).alias("repeated_error"),
    )
