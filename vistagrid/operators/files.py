"""Operators over the frame file tree: JSON sidecars beside JPEG images.

A frame is stored as ``{root}/{shard}/{stem}.json`` beside ``{stem}.jpg``;
retakes sit one folder deeper. Listings are tables of (path, modified_at,
body | content). Pairing is an equi-join on the sidecar path derived from the
image path; parsing uses ``from_json`` with a declared schema and a corrupt
record column, so malformed files are classified rather than failing the job.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistagrid.functions import geo
from vistagrid.functions import pose as P

DEFAULT_FRAMES_ROOT = "/data/frames"

SIDECAR_JSON_SCHEMA = (
    "id string, lat double, lon double, geohash string, pose array<array<double>>, "
    "intrinsics array<array<double>>"
)



def _directory(path: str) -> F.Column:
    return F.regexp_extract(F.col(path), r"^(.*)/[^/]*$", 1)


def _stem(path: str) -> F.Column:
    return F.regexp_extract(F.col(path), r"([^/]*)\.[^./]*$", 1)


def shard_from_path(path: str, root: str = DEFAULT_FRAMES_ROOT) -> F.Column:
    """The folder directly under ``root``."""
    prefix = root.rstrip("/") + "/"
    return F.when(F.col(path).startswith(prefix),
                  F.split(F.substring(F.col(path), len(prefix) + 1, 1 << 30), "/").getItem(0))


def sidecar_path() -> F.Column:
    """The path of the sidecar that the '.jpg' file ``path`` pairs with."""
    return F.concat(F.expr("substring(path, 1, length(path) - 4)"), F.lit(".json"))


def jpg_listing(images: DataFrame, *columns: str) -> DataFrame:
    """Distinct '.jpg' files keyed by the sidecar path they pair with.

    The sidecar path is a one-to-one function of the image path, so removing
    repeated listings on it is the same as on the path, and the join that
    follows reuses the same hash partitioning instead of shuffling again.
    """
    return images.filter(F.col("path").endswith(".jpg")).select(
        F.col("path").alias("image_path"), sidecar_path().alias("json_path"),
        *columns).dropDuplicates(["json_path"])


def sidecar_listing(sidecars: DataFrame, *columns: str) -> DataFrame:
    return sidecars.select(F.col("path").alias("json_path"), *columns).dropDuplicates(
        ["json_path"])


def pair_images_metadata(sidecars: DataFrame, images: DataFrame) -> DataFrame:
    """Each '.jpg' image with the sidecar of the same folder and stem.

    Other extensions ('.JPG', '.jpeg') never pair; unpaired files give no row.
    """
    pairs = jpg_listing(images).join(sidecar_listing(sidecars), "json_path", "inner")
    return pairs.select(
        "json_path", "image_path",
        _directory("json_path").alias("directory"), _stem("json_path").alias("stem"))


def orphan_files(sidecars: DataFrame, images: DataFrame) -> DataFrame:
    """Files that cannot be paired: sidecars without a '.jpg', '.jpg' files without a
    sidecar, and images with any other extension."""
    side = sidecar_listing(sidecars)
    jpg = jpg_listing(images)
    no_image = side.join(jpg, "json_path", "left_anti").select(
        F.col("json_path").alias("path"), F.lit("json").alias("kind"),
        F.lit("no_image").alias("reason"))
    no_sidecar = jpg.join(side, "json_path", "left_anti").select(
        F.col("image_path").alias("path"), F.lit("image").alias("kind"),
        F.lit("no_sidecar").alias("reason"))
    other = images.filter(~F.col("path").endswith(".jpg")).select("path").distinct().select(
        "path", F.lit("image").alias("kind"), F.lit("other_extension").alias("reason"))
    return no_image.unionByName(no_sidecar).unionByName(other)


# Keys a sidecar must have; a key present with a null value is judged by the later checks.
REQUIRED_KEYS = ("id", "lat", "lon", "geohash", "pose")
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}


def _json_items(body: str) -> F.Column:
    """A JSON text as the items of an array; NaN and infinities become 0, null if it is not JSON.

    Inside brackets, text after an object is an error or a second item.
    """
    finite = F.regexp_replace(body, r"\bNaN\b|-?\bInfinity\b", "0")
    return F.try_parse_json(F.concat(F.lit("["), finite, F.lit("]")))


def parse_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Add the sidecar's JSON fields, ``parsed``, ``has_keys``, ``pose_given`` and ``pose_reason``.

    A body that is not a JSON object sets ``parsed`` to false instead of
    failing the job. A field of the wrong type is null and leaves the others
    as they are; a pose that is given but is no array of number arrays has the
    reason 'shape'.
    """
    field = lambda path: F.try_variant_get("_items", path, "variant")
    parsed = df.withColumns({
        "_j": F.from_json(body, SIDECAR_JSON_SCHEMA, JSON_OPTIONS), "_items": _json_items(body)})
    is_object = F.schema_of_variant(field("$[0]")).startswith("OBJECT") & field("$[1]").isNull()
    has_keys = reduce(and_, [field(f"$[0].{key}").isNotNull() for key in REQUIRED_KEYS])
    cols = parsed.select(
        "*", F.coalesce(is_object, F.lit(False)).alias("parsed"), has_keys.alias("has_keys"),
        (field("$[0].pose").isNotNull() & ~F.is_variant_null(field("$[0].pose"))).alias("pose_given"),
        *[F.col(f"_j.{c}").alias(c) for c in ("id", "lat", "lon", "geohash", "pose", "intrinsics")],
    ).drop("_j", "_items", body)
    return P.with_pose_check(cols, "pose", "pose_reason").withColumn(
        "pose_reason", F.when(F.col("pose").isNull() & F.col("pose_given"), F.lit("shape"))
        .otherwise(F.col("pose_reason")))


def parse_sidecars(sidecars: DataFrame) -> DataFrame:
    """Distinct sidecars (keyed ``json_path``) with their JSON fields and pose check."""
    return parse_bodies(sidecar_listing(sidecars, "body"))


def _fields_present() -> F.Column:
    return (F.col("id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
            & F.col("geohash").isNotNull() & F.coalesce("pose_given", F.lit(False)))


def _position_bad() -> F.Column:
    return (F.abs("lat") > 90.0) | (F.abs("lon") > 180.0)


def validate_poses(sidecars: DataFrame) -> DataFrame:
    """Per distinct sidecar that parses: is its pose rigid, and if not, why."""
    p = parse_sidecars(sidecars).filter("parsed")
    return p.select(F.col("json_path").alias("path"), F.col("pose_reason").isNull().alias("valid"),
                    F.col("pose_reason").alias("reason"))


def sidecar_validation(sidecars: DataFrame, root: str = DEFAULT_FRAMES_ROOT,
                       prefix_length: int = 5) -> DataFrame:
    """First failing check per distinct sidecar, or 'ok'."""
    p = geo.with_geohash(parse_sidecars(sidecars), "lat", "lon", "_expected_geohash")
    status = (
        F.when(~F.col("parsed"), F.lit("bad_json"))
        .when(~_fields_present(), F.lit("missing_field"))
        .when(_position_bad(), F.lit("bad_position"))
        .when(F.col("pose_reason").isNotNull(), F.lit("bad_pose"))
        .when(F.col("id") != _stem("json_path"), F.lit("id_mismatch"))
        .when(~F.col("geohash").eqNullSafe(F.col("_expected_geohash")), F.lit("geohash_mismatch"))
        .when(~shard_from_path("json_path", root).eqNullSafe(
            F.substring("geohash", 1, prefix_length)), F.lit("shard_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return p.select(F.col("json_path").alias("path"), status.alias("status"))


def classify_joined(joined: DataFrame, root: str = DEFAULT_FRAMES_ROOT) -> DataFrame:
    """Frame record and ``outcome`` of parsed sidecars joined with their image listing.

    ``joined`` has the parsed sidecar columns (:func:`parse_bodies`) plus the
    image's ``length`` and ``image`` bytes. outcome is 'accepted' or the first of
    'bad_json' (no parse, a required key absent, or a null id or geohash),
    'bad_position' (null, or out of range), 'bad_pose' (a null pose included)
    and 'empty_image'.
    """
    outcome = (
        F.when(~F.col("parsed") | ~F.col("has_keys") | F.col("id").isNull()
               | F.col("geohash").isNull(), F.lit("bad_json"))
        .when(F.col("lat").isNull() | F.col("lon").isNull() | _position_bad(),
              F.lit("bad_position"))
        .when(F.col("pose_reason").isNotNull(), F.lit("bad_pose"))
        .when(F.coalesce(F.col("length"), F.lit(0)) == 0, F.lit("empty_image"))
        .otherwise(F.lit("accepted"))
    )
    return joined.select(
        "json_path", "id", "lat", "lon", "geohash",
        shard_from_path("json_path", root).alias("shard"),
        "pose", "intrinsics", "image", outcome.alias("outcome"), "pose_reason")


def classify_file_pairs(sidecars: DataFrame, images: DataFrame,
                        root: str = DEFAULT_FRAMES_ROOT) -> DataFrame:
    """Every image and sidecar pair as a frame record plus ``outcome``.

    Emptiness is judged from the listed file size, so jobs that drop the
    ``image`` column never read image bytes.
    """
    img = jpg_listing(images, "length", F.col("content").alias("image"))
    return classify_joined(parse_sidecars(sidecars).join(img, "json_path"), root)


def accepted_file_frames(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("outcome") == "accepted").drop("outcome", "pose_reason")


FILE_FRAME_COLUMNS_DDL = (
    "json_path string, id string, lat double, lon double, geohash string, shard string, "
    "pose array<array<double>>, intrinsics array<array<double>>, image binary"
)


def frames_in_bbox(frames: DataFrame, lat_min: float, lat_max: float,
                   lon_min: float, lon_max: float) -> DataFrame:
    """Frame records whose position lies in the box, bounds inclusive."""
    return frames.filter(F.col("lat").between(lat_min, lat_max)
                         & F.col("lon").between(lon_min, lon_max)).select(
        "json_path", "id", "lat", "lon")


def one_row_per_frame_id(frames: DataFrame) -> DataFrame:
    """The frame record with the smallest json_path for each id.

    ``min_by`` over a struct is a partial aggregate, so repeated ids collapse
    before the shuffle and no join back to the input is needed.
    """
    cols = [c for c in frames.columns if c != "id"]
    picked = frames.groupBy("id").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("json_path")).alias("_r"))
    return picked.select("id", *[F.col(f"_r.{c}").alias(c) for c in cols])
