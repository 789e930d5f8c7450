"""Geolocation: zip-prefix centroids, seller-to-customer distances and
regional clusters of customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleaning import parse_int
from starloom.operators.skew import join_splitting_hot_keys
from starloom.plans.star import STAR_CTE_SQL, int_sql

EARTH_RADIUS_KM = 6371.0


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per parsed zip prefix.

    Records are distinct ``row_no`` (re-sent copies count once); a record
    counts when its prefix parses as integer text and both coordinates are
    present. Far-off points are kept.
    """
    records = geolocation.select(
        "row_no", "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
    ).distinct()
    usable = records.select(
        parse_int("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        "geolocation_lat", "geolocation_lng",
    ).filter(F.col("zip_code_prefix").isNotNull() & F.col("geolocation_lat").isNotNull()
             & F.col("geolocation_lng").isNotNull())
    return usable.groupBy("zip_code_prefix").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
    )


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6,371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lng2 - lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def freight_by_distance(fact: DataFrame, dim_sellers: DataFrame, dim_customers: DataFrame,
                        centroids: DataFrame, band_km: int = 100) -> DataFrame:
    """Lines and mean freight per seller-to-customer distance band.

    The fact is first reduced to one row per (seller, customer) pair, so the
    joins to places move pairs, not lines.
    """
    pairs = fact.groupBy("seller_id", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("freight_value").alias("freight_sum"),
        F.count("freight_value").alias("freight_n"),
    )
    c = centroids.select("zip_code_prefix", "lat", "lng")
    sellers = dim_sellers.join(c, dim_sellers["seller_zip_code_prefix"] == c["zip_code_prefix"]) \
        .select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    customers = dim_customers.join(
        c, dim_customers["customer_zip_code_prefix"] == c["zip_code_prefix"]
    ).select("customer_id", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    placed = join_splitting_hot_keys(pairs, sellers, "seller_id", sample_source=fact) \
        .join(customers, "customer_id")
    dist = great_circle_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    band = (F.floor(dist / band_km) * band_km).cast("bigint")
    out = placed.groupBy(band.alias("band_km")).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("freight_sum").alias("freight_sum"),
        F.sum("freight_n").alias("freight_n"),
    )
    return out.select(
        "band_km", "lines",
        F.try_divide(F.col("freight_sum").cast("double"), F.col("freight_n")).alias("avg_freight"),
    )


def customer_geo_clusters(dim_customers: DataFrame, centroids: DataFrame, k: int = 8,
                          seed: int = 7) -> DataFrame:
    """Group zip prefixes of customers into ``k`` regional clusters.

    k-means (Spark ML, distributed) runs on the zip centroids weighted by
    their number of customers, so its input grows with the number of zip
    prefixes, not of customers. One row per customer zip prefix with a
    centroid: its customers, cluster and the cluster's centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    per_zip = dim_customers.filter(F.col("customer_zip_code_prefix").isNotNull()) \
        .groupBy(F.col("customer_zip_code_prefix").alias("zip_code_prefix")) \
        .agg(F.count(F.lit(1)).alias("customers"))
    placed = per_zip.join(centroids.select("zip_code_prefix", "lat", "lng"), "zip_code_prefix")
    vec = VectorAssembler(inputCols=["lat", "lng"], outputCol="features").transform(placed)
    model = KMeans(k=k, seed=seed, featuresCol="features", weightCol="customers",
                   predictionCol="cluster").fit(vec)
    centres = model.clusterCenters()
    spark = dim_customers.sparkSession
    centre_df = spark.createDataFrame(
        [(i, float(cx[0]), float(cx[1])) for i, cx in enumerate(centres)],
        "cluster int, center_lat double, center_lng double")
    assigned = model.transform(vec).select("zip_code_prefix", "customers", "lat", "lng", "cluster")
    return assigned.join(F.broadcast(centre_df), "cluster").select(
        "zip_code_prefix", "customers", "lat", "lng",
        F.col("cluster").cast("bigint").alias("cluster"), "center_lat", "center_lng")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

ZIP_CENTROIDS_SQL = (
    f"SELECT {int_sql('geolocation_zip_code_prefix')} AS zip_code_prefix, "
    "CAST(count(*) AS BIGINT) AS points, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng "
    "FROM (SELECT DISTINCT row_no, geolocation_zip_code_prefix, geolocation_lat, geolocation_lng "
    "FROM zip_geo) WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL "
    f"AND {int_sql('geolocation_zip_code_prefix')} IS NOT NULL GROUP BY 1"
)

FREIGHT_BY_DISTANCE_SQL = (
    f"WITH {STAR_CTE_SQL}, cent AS ({ZIP_CENTROIDS_SQL}), placed AS (SELECT f.freight_value, "
    "2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(cc.lat - sc.lat) / 2), 2) + "
    "cos(radians(sc.lat)) * cos(radians(cc.lat)) * pow(sin(radians(cc.lng - sc.lng) / 2), 2)))) "
    "AS d FROM fact_order_items f JOIN dim_sellers s ON f.seller_id = s.seller_id "
    "JOIN dim_customers c ON f.customer_id = c.customer_id "
    "JOIN cent sc ON s.seller_zip_code_prefix = sc.zip_code_prefix "
    "JOIN cent cc ON c.customer_zip_code_prefix = cc.zip_code_prefix) "
    "SELECT CAST(floor(d / 100) * 100 AS BIGINT) AS band_km, CAST(count(*) AS BIGINT) AS lines, "
    "avg(freight_value)::DOUBLE AS avg_freight FROM placed GROUP BY 1"
)
