"""Secret scans over versioned texts with a ledger of scanned contents.

Every version of every file is addressed by the SHA-256 of its content.  The
ledger holds which rule, at which version, has scanned which content and what it
found.  A scan reads only contents with a rule missing from the ledger, applies
only the missing rules, appends the outcome, and joins findings back to every
path that has ever held the content.  A new rule version scans all contents once
more with that rule alone; copies and unchanged files cost nothing.

Null texts count as empty and have no findings; repeated rows and copies share
one ledger entry but each gets its findings; very long texts are scanned whole;
an empty table gives an empty result and adds nothing to the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import spans as S
from procurelake.llm.tables import read_documents, written
from procurelake.operators.joins import bounded_broadcast

BROADCAST_BLOBS = 100_000  # unseen contents whose hashes may be sent to all executors
LEDGER_SCHEMA = f"blob string, rule string, findings {S.NO_SPANS}"


@dataclass(frozen=True)
class Rule:
    """``least`` is the shortest ``group`` that counts as a finding."""

    kind: str
    version: int
    pattern: str
    least: int = 1
    group: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"

    def findings(self, text: Column) -> Column:
        matches = S.found(text, self.pattern)
        if self.least > 1 or self.group:
            matches = F.filter(matches, lambda m: F.length(
                F.regexp_extract(m["value"], self.pattern, self.group)) >= self.least)
        return S.spans(matches, self.kind)


# Assignments of credentials, cloud access keys and long hexadecimal strings,
# then formats that name themselves: private key blocks, signed web tokens, and
# the personal tokens of code hosts.
RULES = (
    Rule("assign", 1, r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 1),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]++(?:-----END [A-Z ]{0,30}PRIVATE KEY-----)?"),
    Rule("web_token", 1, r"\beyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("host_token", 1, r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None, rules: tuple[Rule, ...] = RULES,
                text: str = "text") -> DataFrame:
    """New ledger rows (blob, rule, findings) for the contents of ``versions``
    (columns ``blob`` and ``text``) and rules that ``ledger`` lacks."""
    wanted = F.array(*(F.lit(r.key) for r in rules))
    if ledger is None:
        contents = versions.withColumn("missing", wanted)
    else:
        done = ledger.groupBy("blob").agg(F.collect_set("rule").alias("done"))
        # Found by hashes alone, so that texts already scanned are never shuffled.
        open_ = versions.select("blob").distinct().join(done, "blob", "left").select(
            "blob", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))).alias("missing")).where(F.size("missing") > 0)
        contents = versions.join(bounded_broadcast(open_, BROADCAST_BLOBS), "blob")
    unseen = contents.select("blob", text, "missing").dropDuplicates(["blob"])
    outcome = F.array(*(
        F.when(F.array_contains("missing", r.key), F.struct(F.lit(r.key).alias("rule"), r.findings(F.col(text)).alias("findings")))
        for r in rules))
    return unseen.select("blob", F.inline(F.filter(outcome, lambda o: o.isNotNull())))


def scan_versions(docs: DataFrame, ledger_path: str | None = None, rules: tuple[Rule, ...] = RULES,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``blob`` and all ``findings`` of each row.  With a path, the
    ledger stored there is read and extended; without, the scan starts afresh."""
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    versions = docs.select(key, content.alias("text")).withColumn("blob", F.sha2("text", 256))
    if ledger_path is None:
        ledger = written(scan_unseen(versions, None, rules), "secret-ledger")
    else:
        spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
        seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
        # Written elsewhere first, as a folder cannot grow while it is read.
        written(scan_unseen(versions, seen, rules), "secret-scan").write.mode("append").parquet(ledger_path)
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    current = ledger.where(F.col("rule").isin([r.key for r in rules]) & (F.size("findings") > 0))
    by_blob = current.groupBy("blob").agg(F.flatten(F.collect_list("findings")).alias("findings"))
    kinds = tuple(dict.fromkeys(r.kind for r in rules))
    return versions.select(key, "blob").join(by_blob, "blob", "left").select(
        key, "blob", S.ordered(F.coalesce("findings", F.array().cast(S.NO_SPANS)), kinds).alias("findings"))


BASE_KINDS = ("assign", "access", "hex")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the basic kinds, and
    all spans."""
    found = scan_versions(read_documents(spark, folder))
    base = F.filter("findings", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *(S.count_of(F.col("findings"), k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(S.written_out(base), 256).alias("base_sha256"), S.written_out(F.col("findings")).alias("spans"))
