"""The kept latest prices follow every append of facts. All facts are made up."""

import datetime as dt
import random
from decimal import Decimal

from gondola.operators.prices import latest_prices, update_latest_prices


def test_updates_equal_the_full_aggregation(spark):
    rng = random.Random(8)
    schema = "product_id string, market_id int, price decimal(12,2), collected_at timestamp"

    def facts(n):
        return [(rng.choice("abcdef"), rng.randint(1, 3), Decimal(rng.randint(1, 9)), dt.datetime(2025, 3, rng.randint(1, 9))) for _ in range(n)]

    appends = [facts(n) for n in (0, 30, 1, 12)]
    latest = spark.createDataFrame([], schema)
    for added in appends:
        latest = update_latest_prices(latest, spark.createDataFrame(added, schema))
    whole = latest_prices(spark.createDataFrame([f for added in appends for f in added], schema))
    assert sorted(latest.collect()) == sorted(whole.collect())
