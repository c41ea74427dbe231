"""Finding the registered site that a record means, by name or by position.

The register is small and fixed in size, so it is the side that is prepared:
names are folded once, and each site is entered into all cells of a spatial
grid from which it can be near. Records then find their site by equality
joins and are not moved while the register is small enough to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import parse_coordinate, space_trim
from roadwatch.operators.sites import EARTH_RADIUS_M, great_circle_metres
from roadwatch.schema import CLEAN_COLUMNS, COUNT

UNKNOWN = "Unknown"
MAX_METRES = 200.0
MAX_EDITS = 2


def fold_case(name: Column) -> Column:
    """The name with Unicode case folding, so that equal results mean names that differ in case only.

    Lower case alone keeps apart what only upper case joins, such as a final
    sigma or a sharp s. The dotless i is no case of i, so it stays out of it.
    """
    aside = F.lit("\ufffe")
    upper = F.upper(F.replace(F.lower(name), F.lit("ı"), aside))
    return F.lower(F.replace(upper, aside, F.lit("ı")))


def _trimmed(name: Column) -> Column:
    return F.regexp_replace(name, r"(?U)^\s+|\s+\z", "")


def _within(lat: Column, lon: Column) -> Column:
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def _cell(lat: Column, lon: Column, size: float) -> list[Column]:
    """The place on the globe as a cell of a cubic grid through it, which has no poles and no date line."""
    lat, lon = F.radians(lat), F.radians(lon)
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * (EARTH_RADIUS_M / size)).cast("long") for axis in axes]


def match_violations_to_sites(clean: DataFrame, sites: DataFrame, max_metres: float = MAX_METRES) -> DataFrame:
    """Every clean row with its site: the one of its name, else the nearest one within ``max_metres``.

    Names match exactly, or else without regard to case and to white space at
    their ends. Ties go to the least site name.
    """
    named = sites.where((F.col("Location") != UNKNOWN) & (_trimmed(F.col("Location")) != ""))
    exact = named.select(F.col("Location").alias("exact_name"), F.struct("Location", "district").alias("exact"))
    by_name = named.groupBy(fold_case(_trimmed(F.col("Location"))).alias("folded_name")).agg(F.min(F.struct("Location", "district")).alias("folded"))

    lat, lon = (parse_coordinate(space_trim(F.col(c))) for c in ("Latitude", "Longitude"))
    surveyed = sites.select("Location", "district", lat.alias("lat"), lon.alias("lon")).where(_within(F.col("lat"), F.col("lon")))
    size = max_metres * 1.01  # a little over the limit, so that rounding moves no site out of reach
    axes = _cell(F.col("lat"), F.col("lon"), size)
    reach = F.array(*[F.array(*[a + d for a, d in zip(axes, (dx, dy, dz))]) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)])
    near = surveyed.select(F.explode(reach).alias("cell"), F.struct("Location", "district", "lat", "lon").alias("site"))
    near = near.groupBy("cell").agg(F.collect_list("site").alias("near"))

    here = F.when(_within(F.col("Latitude"), F.col("Longitude")), F.array(*_cell(F.col("Latitude"), F.col("Longitude"), size)))
    metres = lambda s: F.struct(great_circle_metres(s["lat"], s["lon"], F.col("Latitude"), F.col("Longitude")).alias("metres"), s["Location"], s["district"])
    known = F.col("Location") != UNKNOWN
    rows = clean.select(CLEAN_COLUMNS).withColumns({"folded_name": F.when(known, fold_case(_trimmed(F.col("Location")))), "cell": here})
    found = rows.join(exact, F.col("Location") == F.col("exact_name"), "left").join(by_name, "folded_name", "left").join(near, "cell", "left")
    found = found.select(*CLEAN_COLUMNS, F.coalesce("exact", "folded").alias("named"), F.array_min(F.transform("near", metres)).alias("nearest"))
    by_position = F.col("named").isNull() & (F.col("nearest.metres") <= max_metres)
    return found.select(
        *CLEAN_COLUMNS,
        F.coalesce("named.Location", F.when(by_position, F.col("nearest.Location"))).alias("Site"),
        F.coalesce("named.district", F.when(by_position, F.col("nearest.district"))).alias("district"),
        F.when(F.col("named").isNotNull(), "name").when(by_position, "position").alias("Matched_By"),
        F.when(by_position, F.col("nearest.metres")).alias("Distance_Metres"),
    )


def _pieces(length: Column, edits: int) -> Column:
    """Where to cut a name of ``length`` into one piece more than ``edits``: (piece, start, size)."""
    ends = [F.floor(length * i / (edits + 1)).cast("int") for i in range(edits + 2)]
    return F.array(*[F.struct(F.lit(i).alias("piece"), ends[i].alias("start"), (ends[i + 1] - ends[i]).alias("size")) for i in range(edits + 1)])


def site_name_suggestions(unmatched: DataFrame, sites: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """For each unmatched location the registered names nearest to it, at most ``max_edits`` edits away, case aside.

    A site's name is cut into one piece more than edits are allowed, so one
    piece always survives, shifted by no more places than there are edits.
    Only pairs with such a piece in common are compared as a whole.
    """
    names = sites.select(F.col("Location").alias("Suggested_Site"), fold_case(F.col("Location")).alias("site_name"))
    names = names.withColumn("length", F.length("site_name")).select("*", F.inline(_pieces(F.col("length"), max_edits)))
    names = names.select("Suggested_Site", "site_name", "length", "piece", F.substr("site_name", F.col("start") + 1, F.col("size")).alias("text"))

    places = unmatched.where(F.col("Location") != UNKNOWN).withColumn("name", fold_case(F.col("Location")))
    lengths = F.sequence(F.greatest(F.lit(0), F.length("name") - max_edits), F.length("name") + max_edits)
    cuts = places.select("*", F.explode(lengths).alias("length")).select("*", F.inline(_pieces(F.col("length"), max_edits)))
    shifts = F.sequence(F.greatest(F.lit(0), F.col("start") - max_edits), F.col("start") + max_edits)
    cuts = cuts.select("Location", COUNT, "name", "length", "piece", F.explode(shifts).alias("at"), "size")
    cuts = cuts.withColumn("text", F.substr("name", F.col("at") + 1, F.col("size"))).drop("at", "size").distinct()

    pairs = cuts.join(names, ["length", "piece", "text"]).select("Location", COUNT, "name", "Suggested_Site", "site_name").distinct()
    close = pairs.withColumn("Edits", F.levenshtein("name", "site_name", max_edits)).where("Edits >= 0")
    least = close.groupBy(F.col("Location").alias("place")).agg(F.min("Edits").alias("least"))
    return close.join(least, (F.col("Location") == F.col("place")) & (F.col("Edits") == F.col("least"))).select("Location", COUNT, "Suggested_Site", "Edits")
