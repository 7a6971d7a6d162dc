"""Synthetic tables: schema-driven rows with valid keys, reproducible by seed.

Every value is a function of (seed, column, row id) through ``xxhash64``, so
output never depends on partitioning or on which executor made it. Unique
columns are bijections of the row id; foreign keys pick a parent by hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Syllables that names, companies and cities are built from.
SYLLABLES = ["ka", "lo", "mi", "ra", "ven", "tor", "sel", "dor", "ham", "nis", "qu", "fen",
             "bel", "ost", "lu", "pix", "ri", "ta", "vin", "zo"]
COMPANY_SUFFIXES = ["Ltd", "Group", "Labs", "Works", "Trading", "Systems"]
EMAIL_DOMAINS = ["example.com", "example.net", "example.org"]


def _h(seed: int, column: str, id_col: Column, salt: int = 0) -> Column:
    """A non-negative 63-bit hash of (seed, column, id, salt)."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(column), id_col, F.lit(salt)) % F.lit(1 << 62))


def _pick(values: list, h: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(h, F.lit(len(values))) + 1).cast("int"))


def _word(seed: int, column: str, id_col: Column, parts: int = 3) -> Column:
    syl = [_pick(SYLLABLES, _h(seed, column, id_col, i)) for i in range(parts)]
    w = F.concat(*syl)
    return F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 100))


def value_for(field: T.StructField, id_col: Column, seed: int, n: int,
              choices: list | None = None, unique: bool = False) -> Column:
    """A value for one column, chosen by its name, choices and type."""
    name, dt = field.name.lower(), field.dataType
    h = _h(seed, field.name, id_col)
    if choices:
        return _pick(choices, h).cast(dt)
    if isinstance(dt, T.StringType):
        if "email" in name:
            return F.concat(F.lower(_word(seed, name, id_col, 2)), F.lit("."), id_col.cast("string"),
                            F.lit("@"), _pick(EMAIL_DOMAINS, h))
        if "phone" in name:
            return (F.lit(13000000000) + _permute(id_col, n, seed)).cast("string")
        if "username" in name or "user" in name:
            return F.concat(F.lower(_word(seed, name, id_col, 2)), F.lit("_"), id_col.cast("string"))
        if "company" in name:
            return F.concat(_word(seed, name, id_col, 2), F.lit(" "),
                            _pick(COMPANY_SUFFIXES, _h(seed, name, id_col, 9)))
        if "address" in name or "owner" in name or "contract" in name:
            return F.concat(F.lit("0x"), *[F.lower(F.lpad(F.hex(_h(seed, name, id_col, i)), 16, "0"))
                                           .substr(1, w) for i, w in ((1, 16), (2, 16), (3, 8))])
        text = F.concat(_word(seed, name, id_col, 2), F.lit(" "),
                        (F.pmod(h, F.lit(1000))).cast("string"))
        return F.concat(text, F.lit("#"), id_col.cast("string")) if unique else text
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        if unique:
            return (_permute(id_col, n, seed) + 1).cast(dt)
        bound = {T.ByteType: 100, T.ShortType: 10000}.get(type(dt), 1000000)
        return F.pmod(h, F.lit(bound)).cast(dt)
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return F.round(F.pmod(h, F.lit(1000000)) / 100.0, 2).cast(dt)
    if isinstance(dt, T.DecimalType):
        return (F.pmod(h, F.lit(10 ** 6)) / 100).cast(dt)
    if isinstance(dt, T.BooleanType):
        return F.pmod(h, F.lit(2)) == 1
    if isinstance(dt, T.DateType):
        return F.date_add(F.lit("2020-01-01").cast("date"), F.pmod(h, F.lit(1826)).cast("int"))
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.timestamp_seconds(F.lit(1577836800) + F.pmod(h, F.lit(157766400))).cast(dt)
    if isinstance(dt, T.ArrayType):
        return F.array().cast(dt)
    if isinstance(dt, T.MapType):
        return F.create_map().cast(dt)
    return F.lit(None).cast(dt)


def _permute(id_col: Column, n: int, seed: int) -> Column:
    """A bijection of 0..n-1: an affine map with a multiplier coprime to n."""
    import math
    # Bounded so that id * a fits a long at any row count.
    a = (seed * 2654435761 + 40503) % min(max(n, 1), 2**62 // max(n, 1)) or 1
    while math.gcd(a, max(n, 1)) != 1:
        a += 1
    b = (seed * 97 + 13) % max(n, 1)
    return F.pmod(id_col * F.lit(a) + F.lit(b), F.lit(max(n, 1)))


def generate_table(spark: SparkSession, schema: T.StructType, n: int, seed: int = 0,
                   choices: dict[str, list] | None = None, unique: list[str] | None = None,
                   required: list[str] | None = None, id_col: str | None = None) -> DataFrame:
    """``n`` rows of ``schema``. Columns not ``required`` (and nullable) stay null,
    as optional fields do; ``choices`` limit a column to given values;
    ``unique`` columns never repeat; ``id_col`` is 1..n."""
    choices, unique = choices or {}, set(unique or [])
    required = set(required) if required is not None else {f.name for f in schema.fields}
    rid = F.col("id")
    cols = []
    for f in schema.fields:
        if f.name == id_col:
            cols.append((rid + 1).cast(f.dataType).alias(f.name))
        elif f.name not in required and f.nullable:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(value_for(f, rid, seed, n, choices.get(f.name), f.name in unique)
                        .cast(f.dataType).alias(f.name))
    return spark.range(n).select(*cols)


def generate_related(spark: SparkSession, parent: DataFrame, parent_key: str, n_children: int,
                     child_schema: T.StructType, child_key: str, foreign_key: str, seed: int = 0,
                     inherit: list[str] | None = None) -> DataFrame:
    """Child rows whose foreign key names an existing parent, picked by hash
    among the parent keys; ``inherit`` columns are copied from that parent.

    Parents are numbered densely once, so any key set works.
    """
    from quarry.operators.ordering import row_number_in_group
    numbered = row_number_in_group(parent.select(parent_key, *(inherit or [])), [],
                                   [F.col(parent_key).asc()], name="__pn")
    n_parents = numbered.count()
    own = [f for f in child_schema.fields if f.name not in (foreign_key, *(inherit or []))]
    kids = generate_table(spark, T.StructType(own), n_children, seed, id_col=child_key)
    kids = kids.withColumn("__pn", F.pmod(_h(seed, foreign_key, F.col(child_key)),
                                          F.lit(max(n_parents, 1))) + 1)
    joined = kids.join(numbered, "__pn").withColumnRenamed(parent_key, foreign_key)
    return joined.select(*[f.name for f in child_schema.fields])


def generate_people(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    """Name, company, city and a unique phone for ``n`` people."""
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("company", T.StringType()),
                           T.StructField("city", T.StringType()),
                           T.StructField("phone", T.LongType())])
    rid = F.col("id")
    return spark.range(n).select(
        (rid + 1).alias("id"),
        F.concat(_word(seed, "first", rid, 2), F.lit(" "), _word(seed, "last", rid, 3)).alias("name"),
        value_for(schema["company"], rid, seed, n).alias("company"),
        _word(seed, "city", rid, 3).alias("city"),
        (F.lit(13000000000) + _permute(rid, n, seed)).alias("phone"))
