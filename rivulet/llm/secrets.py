"""Secret scans over every version of every file, each distinct content scanned once per rule version.

Versions are content-addressed (SHA-256 of the text). A ledger table keeps, per content and rule version, the spans
found. A scan looks only at (content, rule version) pairs the ledger lacks, appends them, and joins findings back to
all versions that hold the content. All of it is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import read_table
from rivulet.session import scratch_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost matches of ``pattern``, dropped where ``group`` has fewer than ``least`` characters.

    A dropped match still uses up its text. A pattern that is one greedy run of a character class can state its least
    length itself, as a run that is too short holds no longer one.

    Raise ``version`` when the pattern changes; contents already scanned are then scanned again for this rule only.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    version: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RUN = 256  # matches put together at once
SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint>"
LEDGER = "blob binary, kind string, version int, spans array<struct<start:bigint,end:bigint>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out a single time."""
    return F.transform(F.array(value), use)[0]


def _in_runs(items: Column) -> Column:
    """An array cut into runs. Adding to an array copies it, so long results are put together run by run."""
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / RUN).cast("int")), lambda i: F.slice(items, i * RUN + 1, RUN))
    return F.when(F.size(items) > 0, runs).otherwise(F.slice(F.array(items), 1, 0))


def matched_spans(text: Column, rule: Rule) -> Column:
    """Spans (start, end exclusive, in code points) of a rule's leftmost non-overlapping matches.

    Start and end come from the lengths of the matches and of the text between them.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    between = F.split(text, rule.pattern, -1)
    none = F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["0"])
        end = start + F.length(part["1"])
        kept = F.length(F.regexp_extract(part["1"], rule.pattern, rule.group)) >= rule.least
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def add_run(state: Column, run: Column) -> Column:
        spans = F.aggregate(run, F.struct(state["at"].alias("at"), none.alias("spans")), step)
        return _once(spans, lambda new: F.struct(new["at"].alias("at"), F.concat(state["runs"], F.array(new["spans"])).alias("runs")))

    parts = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("0"), found.alias("1"))
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.expr("cast(array() as array<array<struct<start:bigint,end:bigint>>>)").alias("runs"))
    return F.when(text.rlike(rule.pattern), _once(parts, lambda p: F.aggregate(_in_runs(p), begin, add_run, lambda state: F.flatten(state["runs"])))).otherwise(none)


def scan(versions: DataFrame, ledger: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date with ``versions`` and return them with the findings in their texts.

    ``versions`` may hold any columns; the result adds ``secret_spans`` (array of start, rank, kind, end, ordered by
    start, then by the order of the rules), replacing a column of that name. A null text counts as empty. Running it
    again adds nothing to the ledger; a run that dies before its write commits leaves the ledger as it was.
    """
    spark = versions.sparkSession
    addressed = versions.withColumn("__blob", F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)))
    blobs = addressed.select("__blob", F.coalesce(F.col(text), F.lit("")).alias("__text"))
    seen = _ledger(spark, ledger)
    if seen is not None:
        done = seen.groupBy("blob").agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("__done"))
        blobs = blobs.join(done.withColumnRenamed("blob", "__blob"), "__blob", "left")
    else:
        blobs = blobs.withColumn("__done", F.expr("cast(null as array<string>)"))
    every = F.array(*[F.lit(f"{r.kind}:{r.version}") for r in rules])
    unseen = blobs.filter(F.col("__done").isNull() | (F.size(F.array_except(every, F.col("__done"))) > 0))
    once = unseen.groupBy("__blob").agg(F.first("__text").alias("__text"), F.first("__done").alias("__done"))
    pairs = [
        F.when(
            ~F.coalesce(F.array_contains("__done", f"{r.kind}:{r.version}"), F.lit(False)),
            F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), matched_spans(F.col("__text"), r).alias("spans")),
        )
        for r in rules
    ]
    new = once.select(F.col("__blob").alias("blob"), F.explode(F.array_compact(F.array(*pairs))).alias("pair")).select("blob", "pair.*")
    new.write.mode("append").parquet(ledger)

    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(f"{r.kind}:{r.version}"), F.lit(i))])
    found = (
        _ledger(spark, ledger)
        .filter(F.size("spans") > 0)
        .withColumn("rank", rank[F.concat_ws(":", "kind", "version")])
        .filter(F.col("rank").isNotNull())
        .withColumn("spans", F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.col("rank").alias("rank"), F.col("kind").alias("kind"), s["end"].alias("end"))))
        .groupBy(F.col("blob").alias("__blob"))
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("__spans"))
    )
    return (
        addressed.join(found, "__blob", "left")
        .withColumn("secret_spans", F.coalesce(F.col("__spans"), F.expr(f"cast(array() as array<{SPAN}>)")))
        .drop("__blob", "__spans")
    )


def _ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The ledger as it stands; None where none was written yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.schema(LEDGER).parquet(path)


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping and touching spans share one mask."""
    none = F.expr("cast(array() as array<string>)")

    def mask_run(state: Column, run: Column) -> Column:
        """The text from where the last run ended to where this one ends, as one string."""
        base = F.greatest(state["at"], F.lit(0))
        last = F.greatest(F.array_max(F.transform(run, lambda span: span["end"])), base)

        def step(inner: Column, span: Column, stretch: Column) -> Column:
            at = F.greatest(inner["at"], F.lit(0))
            gap = F.substring(stretch, (at - base + 1).cast("int"), F.greatest(span["start"] - at, F.lit(0)).cast("int"))
            parts = F.when(span["start"] > inner["at"], F.concat(inner["parts"], F.array(F.concat(gap, F.lit(mask))))).otherwise(inner["parts"])
            return F.struct(F.greatest(span["end"], inner["at"]).alias("at"), parts.alias("parts"))

        stretch = F.substring(text, (base + 1).cast("int"), (last - base).cast("int"))
        masked = _once(stretch, lambda held: F.aggregate(run, F.struct(state["at"].alias("at"), none.alias("parts")), lambda inner, span: step(inner, span, held)))
        return _once(masked, lambda new: F.struct(new["at"].alias("at"), F.concat(state["parts"], F.array(F.array_join(new["parts"], ""))).alias("parts")))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    # No span ends before the text starts, so the first one never touches another.
    start = F.struct(F.lit(-1).cast("bigint").alias("at"), none.alias("parts"))
    return F.when(F.size(spans) > 0, F.aggregate(_in_runs(spans), start, mask_run, finish)).otherwise(text)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, by kind, with their places in the text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = F.transform("secret_spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    # Ids and contents alone travel back to the findings, so the text is read but not shuffled again.
    found = scan(documents, scratch_path(spark, "secret-ledger")).select("doc_id", "secret_spans")

    def count(kind: str) -> Column:
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("bigint")

    joined = F.array_join(marked, ",")
    return found.select(
        "doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in RULES], F.sha2(joined, 256).alias("base_sha256"), joined.alias("spans")
    )
