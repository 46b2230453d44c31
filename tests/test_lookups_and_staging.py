"""Lookups by keys that exist, staging contents, and the enrichment of the arrivals fact."""

from __future__ import annotations

from pyspark.sql import functions as F

from inputs import duck
from starlathe.plans import arrivals


def test_arrivals_fact_takes_port_city_and_state_from_the_port_list(spark, small_dir):
    fact = arrivals.arrivals_fact(spark, small_dir)
    assert fact.count() == arrivals.arrivals_clean(spark, small_dir).count()
    ports = duck(small_dir).execute(arrivals.PORT_DIMENSION_SQL).df()
    by_id = {r.id: (r.portcity, r.portstate) for r in ports.itertuples()}
    for r in fact.select("i94port", "portcity", "portstate").distinct().collect():
        assert (r["portcity"], r["portstate"]) == by_id.get(r["i94port"], (None, None))
    assert fact.where(F.col("total_pop").isNotNull()).count() > 0
