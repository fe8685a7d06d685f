"""Hotspot clustering jobs over located clean bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import clustering
from ridelens.plans import inputs
from ridelens.plans.sqltext import haversine, over_located


def _located(spark, base_dir):
    return inputs.located(spark, base_dir)


def dbscan_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster label and core flag per located booking (eps 1 km, 50 rows)."""
    return clustering.dbscan(_located(spark, base_dir))


def snapped_dbscan_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same clustering after snapping pickups to a 0.001° grid."""
    return clustering.snapped_dbscan(_located(spark, base_dir))


def cluster_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    located = _located(spark, base_dir)
    return clustering.cluster_summary(clustering.dbscan(located), located)


def cluster_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return clustering.cluster_stats(clustering.dbscan(_located(spark, base_dir)))


def top_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return clustering.top_clusters(cluster_summary(spark, base_dir))


_DBSCAN = f"""
, pts AS (SELECT pickup_lat AS lat, pickup_lon AS lon, count(*) AS w, min(row_order) AS pid
          FROM located_bookings_dev WHERE pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL GROUP BY 1, 2),
pairs AS (SELECT a.pid AS a, b.pid AS b, b.w AS bw FROM pts a JOIN pts b
          ON {haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 1.0),
dens AS (SELECT a AS pid, sum(bw) AS n FROM pairs GROUP BY a),
core AS (SELECT pid FROM dens WHERE n >= 50),
ce AS (SELECT a, b FROM pairs WHERE a IN (SELECT pid FROM core) AND b IN (SELECT pid FROM core)),
reach(src, dst) AS (SELECT a, b FROM ce UNION SELECT r.src, ce.b FROM reach r JOIN ce ON r.dst = ce.a),
comp AS (SELECT src AS pid, min(dst) AS label FROM reach GROUP BY src),
num AS (SELECT label, row_number() OVER (ORDER BY label) - 1 AS cluster FROM (SELECT DISTINCT label FROM comp)),
cc AS (SELECT comp.pid, num.cluster FROM comp JOIN num USING (label)),
border AS (SELECT p.a AS pid, min(cc.cluster) AS bc FROM pairs p JOIN cc ON p.b = cc.pid GROUP BY p.a),
lab AS (SELECT pts.lat, pts.lon, pts.pid IN (SELECT pid FROM core) AS is_core,
               CAST(CASE WHEN pts.pid IN (SELECT pid FROM core) THEN cc.cluster ELSE coalesce(border.bc, -1) END
                    AS BIGINT) AS cluster
        FROM pts LEFT JOIN cc USING (pid) LEFT JOIN border USING (pid)),
labels AS (SELECT b.booking_id, lab.cluster, lab.is_core, b.pickup_lat, b.pickup_lon
           FROM located_bookings_dev b JOIN lab ON b.pickup_lat = lab.lat AND b.pickup_lon = lab.lon),
summary AS (SELECT cluster, count(*) AS bookings, avg(pickup_lat) AS centroid_lat, avg(pickup_lon) AS centroid_lon
            FROM labels WHERE cluster <> -1 GROUP BY cluster)"""


def _recursive(sql: str) -> str:
    return sql.replace("WITH ", "WITH RECURSIVE ", 1)


DBSCAN_HOTSPOTS_SQL = _recursive(over_located(_DBSCAN + "\nSELECT booking_id, cluster, is_core FROM labels"))
CLUSTER_SUMMARY_SQL = _recursive(over_located(_DBSCAN + "\nSELECT * FROM summary"))
CLUSTER_STATS_SQL = _recursive(over_located(_DBSCAN + """
SELECT count(DISTINCT cluster) FILTER (WHERE cluster <> -1) AS n_clusters,
       count(*) FILTER (WHERE cluster = -1) AS noise_rows,
       coalesce(count(*) FILTER (WHERE cluster = -1) / nullif(count(*), 0), 0) AS noise_share
FROM labels"""))
TOP_CLUSTERS_SQL = _recursive(over_located(_DBSCAN + """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY bookings DESC, cluster) AS INTEGER) AS rank,
                      cluster, bookings, centroid_lat, centroid_lon FROM summary) WHERE rank <= 10"""))
