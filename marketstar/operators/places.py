"""The usual place of every zip prefix, to correct misspelt, missing or numeric city names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.text import fold_place


def places_by_zip_prefix(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per zip prefix: the city and state that most of its customer and seller rows name.

    Case, accents and edge spaces don't matter.  Rows without a state, or whose
    city has no letter, name no place.  Ties go to the smaller city, then state.
    """
    def rows(table: DataFrame, kind: str) -> DataFrame:
        return table.select(F.col(f"{kind}_zip_code_prefix").alias("zip_code_prefix"), F.col(f"{kind}_city").alias("city"),
                            F.col(f"{kind}_state").alias("state"), F.lit(kind == "customer").alias("of_customer"))

    # Rows are counted by their stored text first, so that each spelling is folded once per prefix.
    spelt = (rows(customers, "customer").union(rows(sellers, "seller")).where("zip_code_prefix BETWEEN 0 AND 99999")
             .groupBy("zip_code_prefix", "city", "state")
             .agg(F.count_if("of_customer").alias("customers"), F.count("*").alias("n")))
    places = (spelt.withColumn("city", fold_place("city")).withColumn("state", fold_place("state"))
              .groupBy("zip_code_prefix", "city", "state").agg(F.sum("customers").alias("customers"), F.sum("n").alias("n")))
    named = F.col("city").rlike(r"\p{L}") & F.col("state").isNotNull()
    return (places.groupBy("zip_code_prefix")
            .agg(F.min(F.when(named, F.struct((-F.col("n")).alias("n"), "city", "state"))).alias("top"),
                 F.sum("customers").alias("customers"), F.sum("n").alias("n"))
            .select("zip_code_prefix", "top.city", F.upper("top.state").alias("state"), F.col("customers").alias("customer_rows"),
                    (F.col("n") - F.col("customers")).alias("seller_rows"),
                    F.coalesce(-F.col("top.n") / F.col("n"), F.lit(0.0)).alias("place_share")))


def _folded(column: str) -> str:
    return rf"nullif(regexp_replace(lower(strip_accents({column})), '^\s+|\s+$', '', 'g'), '')"


PLACES_BY_ZIP_PREFIX_SQL = rf"""
WITH zips AS (
    SELECT customer_zip_code_prefix AS zip, {_folded("customer_city")} AS city, {_folded("customer_state")} AS state, 1 AS c FROM raw_customers
    UNION ALL SELECT seller_zip_code_prefix, {_folded("seller_city")}, {_folded("seller_state")}, 0 FROM raw_sellers),
named AS (SELECT zip, city, state, count(*) AS n FROM zips
          WHERE state IS NOT NULL AND regexp_matches(city, '\p{{L}}') GROUP BY ALL),
top AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY zip ORDER BY n DESC, city, state) = 1)
SELECT zips.zip AS zip_code_prefix, any_value(top.city) AS city, upper(any_value(top.state)) AS state,
       CAST(sum(c) AS BIGINT) AS customer_rows, CAST(sum(1 - c) AS BIGINT) AS seller_rows,
       coalesce(any_value(n) / count(*), 0) AS place_share
FROM zips LEFT JOIN top ON zips.zip = top.zip WHERE zips.zip BETWEEN 0 AND 99999 GROUP BY 1"""
