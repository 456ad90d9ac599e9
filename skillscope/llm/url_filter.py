"""URL lists that change over time, applied to captures as of their fetch.

Dated changes of list entries become intervals in which an entry was active. A capture is
judged by the entries active when it was fetched, so old captures aren't judged by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# List entries are few beside captures; each is copied this often, so that captures of one host meet them in many tasks.
SPREAD = 16


def intervals(changes: DataFrame) -> DataFrame:
    """Turn ``changes`` (list, entry, action, changed_at) into intervals: list, entry, valid_from, valid_to.

    An entry is active from an ``add`` to the next ``remove``, the end exclusive and null while it
    is active. Of changes at one time the ``remove`` counts last. Repeated changes have no effect;
    rows with a null are left out. The case of an entry's path counts, that of its host does not.
    """
    entry = F.concat(F.lower(F.regexp_extract("entry", "^[^/]*", 0)), F.regexp_extract("entry", "(?s)/.*$", 0))
    by_entry = Window.partitionBy("list", "entry").orderBy("changed_at", "action")
    turns = (changes.where("action in ('add', 'remove')").select("list", entry.alias("entry"), "action", "changed_at").dropna()
             .withColumn("before", F.lag("action").over(by_entry)).where("coalesce(before, 'remove') <> action"))
    return (turns.withColumn("valid_to", F.lead("changed_at").over(by_entry)).where("action = 'add'")
            .select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_to").where("valid_to is null or valid_to > valid_from"))


def url_keys(url: Column) -> Column:
    """The entries that would cover a URL: its host, each parent domain, and each leading part of its path.

    Scheme, user, port, query and fragment are ignored, and case but for the path.
    """
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^(?:[^/?#@]*@)?([^/?#:]*)", 1)), r"\.$", "")
    path = F.regexp_extract(bare, r"^[^/?#]*(/[^?#]*)", 1)
    labels, steps = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda s: s != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    pages = F.when(F.size(steps) > 0, F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat(
        host, F.lit("/"), F.array_join(F.slice(steps, 1, i), "/")))).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.array_distinct(F.concat(domains, pages))).otherwise(F.array().cast("array<string>"))


def judged(captures: DataFrame, changes: DataFrame, allow_list: str = "allow") -> DataFrame:
    """Add to each capture (url, fetched_at) the entries active at its fetch and the verdict.

    New columns: ``matches``, an array of (list, entry), longest entry first; ``blocked``, whether
    the longest active entry is on another list than ``allow_list``, which wins a tie. Captures
    with a null url or time match nothing. Input columns of these names are replaced.
    """
    entries = intervals(changes).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    plain = captures.drop("matches", "blocked")
    # One row for each URL and time: repeated captures are judged once.
    distinct = plain.where("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
    keys = distinct.select("url", "fetched_at", F.explode(url_keys(F.col("url"))).alias("entry")).withColumn(
        "salt", F.pmod(F.xxhash64("url", "fetched_at"), F.lit(SPREAD)).cast("int"))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = keys.join(entries, ["entry", "salt"]).where(active)
    match = F.struct((-F.length("entry")).alias("below"), (F.col("list") != allow_list).alias("blocks"), "list", "entry")
    verdicts = hits.groupBy("url", "fetched_at").agg(F.array_sort(F.collect_set(match)).alias("found")).select(
        "url", "fetched_at", F.transform("found", lambda m: F.struct(m["list"].alias("list"), m["entry"].alias("entry"))).alias("matches"),
        F.col("found")[0]["blocks"].alias("blocked"))
    none = F.array().cast("array<struct<list:string,entry:string>>")
    return (plain.join(verdicts, ["url", "fetched_at"], "left")
            .select(*[F.col(c) for c in plain.columns], F.coalesce("matches", none).alias("matches"), F.coalesce("blocked", F.lit(False)).alias("blocked")))
