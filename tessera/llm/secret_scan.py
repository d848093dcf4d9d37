"""Secret scan with corpus-wide ownership: who else has this credential?

Candidates are found by patterns.  Each one's value is then looked up in the whole corpus: a
value that several owners have is a widely copied example, while one that a single owner has
looks live.  Everything runs on built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read
from tessera.operators.lineage import cut


@dataclass(frozen=True)
class Kind:
    """A kind of candidate: its pattern, the group that holds the secret, and its least length."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


# Runs are matched whole; looking behind keeps the search from starting inside one.
KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
)
# Long mixed runs without a telling context: reported only if they belong to one owner.
KEY = Kind("key", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{32,}")
# A value found with at least so many owners is a copied example.
COPIED_OWNERS = 3


def matches(text: Column, number: int, kind: Kind) -> Column:
    """All matches of one kind: the kind's number, the text's length before, the match's length, the secret.

    The pieces between the matches come from splitting the text at the same pattern.
    """
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    found = F.transform(F.arrays_zip(whole.alias("whole"), value.alias("value"), gaps.alias("gap")), lambda m: F.struct(
        F.lit(number).alias("kind"), m["gap"].alias("gap"), F.length(m["whole"]).alias("length"),
        m["value"].alias("value")))
    # The last gap follows the last match and has none of its own.
    return F.when(text.rlike(kind.pattern), F.filter(found, lambda m: m["value"].isNotNull()))


def find(texts: DataFrame, id_col: str, owner_col: str, text_col: str = "text",
         copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """Every candidate with its place and its spread over the corpus.

    One row for each candidate: ``id``, ``kind``, ``start`` and ``end`` (code points, end
    exclusive), ``owners`` and ``texts`` that have the same value, and ``live``: fewer than
    ``copied_owners`` owners have it.  Null owners count as one owner.  Null and empty texts
    have no candidates.  Rows repeated with the same id and text count once.
    """
    text = F.col(text_col)
    kinds = [*KINDS, KEY]
    arrays = [F.coalesce(matches(text, i, kind), F.array().cast("array<struct<kind:int,gap:int,length:int,value:string>>"))
              for i, kind in enumerate(kinds)]
    # Matches of a kind are numbered in order, so that lengths add up to places.
    raw = (texts.where(text.rlike("|".join(f"(?:{kind.pattern})" for kind in kinds)))
           .select(F.col(id_col).alias("id"), F.col(owner_col).cast("string").alias("owner"),
                   F.xxhash64(text).alias("text"), F.posexplode(F.concat(*arrays)).alias("place", "match"))
           .select("id", "owner", "text", "place", "match.*").dropDuplicates(["id", "text", "kind", "place"]))
    to_here = Window.partitionBy("id", "text", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*(F.lit(kind.least) for kind in kinds)), F.col("kind") + 1)
    candidates = cut(raw.withColumn("end", F.sum(F.col("gap").cast("long") + F.col("length")).over(to_here))
                     .where(F.length("value") >= least)
                     .select("id", "owner", "kind", (F.col("end") - F.col("length")).alias("start"), "end",
                             F.xxhash64("value").alias("value"), "text"))
    spread = (candidates.groupBy("value", "owner").agg(F.count_distinct("id").alias("texts"))
              .groupBy("value").agg(F.count("*").alias("owners"), F.sum("texts").alias("texts")))
    names = F.array(*(F.lit(kind.name) for kind in kinds))
    return candidates.drop("text").join(spread, "value").select(
        "id", F.element_at(names, F.col("kind") + 1).alias("kind"), F.col("kind").alias("rank"), "start", "end",
        "owners", "texts", (F.col("owners") < copied_owners).alias("live"))


def redact(texts: DataFrame, id_col: str, owner_col: str, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows and columns, with every live-looking secret replaced by ``mark``.

    Copied examples stay, and so does everything else.
    """
    live = (find(texts, id_col, owner_col, text_col).where("live").groupBy("id")
            .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")))
    text = F.col(f"row.{text_col}")
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    step = lambda done, span: F.struct(
        F.greatest(done["at"], span["end"]).alias("at"),
        F.when(span["start"] >= done["at"], F.concat(
            done["text"], F.substr(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")), F.lit(mark)))
        .otherwise(done["text"]).alias("text"))
    finish = lambda done: F.concat(done["text"], F.substr(text, (done["at"] + 1).cast("int")))
    changed = F.when(F.col("spans").isNull(), text).otherwise(F.aggregate("spans", begin, step, finish))
    joined = texts.select(F.struct("*").alias("row"), F.col(id_col).alias("id")).join(live, "id", "left")
    return joined.select(*(changed.alias(name) if name == text_col else F.col("row")[name].alias(name)
                           for name in texts.columns))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates of every document; ``live`` and ``copied`` tell what the corpus says of them."""
    documents = read(spark, tables_dir, "documents")
    found = find(documents, "doc_id", "source").where(f"kind != '{KEY.name}' or live")
    base = F.col("kind") != KEY.name
    span = F.struct("start", "rank", F.concat_ws(":", "kind", "start", "end").alias("span"))
    listed = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: s["span"]), ",")
    count = lambda condition: F.count(F.when(condition, 1))
    by_id = found.groupBy(F.col("id").alias("doc_id")).agg(
        *(count(F.col("kind") == kind.name).alias(f"n_{kind.name}") for kind in KINDS),
        F.sha2(listed(F.collect_list(F.when(base, span))), 256).alias("base_sha256"),
        listed(F.collect_list(span)).alias("spans"),
        count(F.col("live")).alias("n_live"), count(~F.col("live")).alias("n_copied"))
    none = {f"n_{kind.name}": 0 for kind in KINDS} | {"spans": "", "n_live": 0, "n_copied": 0}
    return (documents.select("doc_id").join(by_id, "doc_id", "left")
            .withColumn("base_sha256", F.coalesce("base_sha256", F.sha2(F.lit(""), 256))).fillna(none))
