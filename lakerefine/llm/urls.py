"""Which web pages to keep, judged by their addresses: by rules first, else by what the rules say of similar paths.

Each host's paths form a tree of templates, such as ``/en/*``: a segment stays in it if enough of the host's addresses
have it at that place, all others are wildcards. Addresses that a rule judges are the labelled ones. From the root
of the tree down, a branch has the share of blocked addresses among its labelled ones, smoothed by that of
its parent; a branch that does not differ from its parent by more than chance is merged with it. The same
template over all hosts is where a host's tree starts from. Templates whose smoothed share of blocked
addresses is too high are rejected. Everything is done with Spark's own functions.

An address that is null or has no ``://`` has an empty host and path. Rows may repeat, and an empty table gives
an empty result. Without labelled addresses everything is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.session import materialize

#: A segment stays if at least this share of its host's addresses have it.
MIN_SHARE = 0.02
#: Segments further down a path are all wildcards.
MAX_DEPTH = 8
#: How many labelled addresses the parent's share counts for.
PRIOR = 5.0
#: Differences from the parent below this chi-squared value may be chance (95 %).
CHANCE = 3.84
MAX_BLOCKED = 0.8


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains, where the path starts with ``path``."""

    allow: bool
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path without query and fragment."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def ruled(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``rule`` and ``verdict``; null without one."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.host)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        own = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit("allow" if r.allow else "block").alias("verdict"))
        found = F.when(fits, own).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[Rule], keys: Sequence[str] = ("page_id",), url: str = "url") -> DataFrame:
    """``keys``, ``host``, ``path``, ``rule`` (its host and path) and ``verdict`` (``allow`` or ``block``) per row."""
    host, path = host_and_path(F.col(url))
    parsed = pages.select(F.struct(*keys).alias("row"), host.alias("host"), path.alias("path")).withColumns({
        "found": ruled(F.col("host"), F.col("path"), rules), "shape": _shape(F.col("path"))})
    shapes = materialize(parsed.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.count("found").alias("labelled"),
        F.count_if(F.col("found.verdict") == "block").alias("blocked")), "url-shapes")
    judged = reject_templates(shapes).hint("rebalance")  # so that the join can split a large host
    # Addresses with a rule need no template; without a host to look up they stay where they are.
    asks = F.when(F.col("found").isNull(), F.col("host"))
    return parsed.withColumn("asks", asks).alias("u").join(
        judged.alias("j"), (F.col("u.asks") == F.col("j.host")) & (F.col("u.shape") == F.col("j.shape")), "left").select(
        "u.row.*", "u.host", "u.path", "u.found.rule",
        F.coalesce("u.found.verdict", F.when(F.col("j.rejected"), "block").otherwise("allow")).alias("verdict"))


def _shape(path: Column) -> Column:
    """The first segments of a path, with numbers, which always vary, as ``#``."""
    segments = F.filter(F.split(path, "/", MAX_DEPTH + 2), lambda s: s != "")
    return F.transform(F.slice(segments, 1, MAX_DEPTH), lambda s: F.regexp_replace(F.substring_index(s, "/", 1), "[0-9]+", "#"))


def reject_templates(shapes: DataFrame) -> DataFrame:
    """Whether the template of each ``host`` and ``shape`` is ``rejected``, from their numbers ``n`` of addresses,
    ``labelled`` ones and ``blocked`` ones."""
    segments = shapes.select("host", "n", F.posexplode("shape").alias("place", "segment")).groupBy("host", "place", "segment").agg(
        F.sum("n").alias("n"))
    sizes = shapes.groupBy("host").agg(F.sum("n").alias("size"))
    # At most 1 / MIN_SHARE segments for each place.
    fixed = segments.join(sizes, "host").where(F.col("n") >= MIN_SHARE * F.col("size")).groupBy("host").agg(
        F.collect_list(F.concat_ws("/", "place", "segment")).alias("fixed"))

    def general(segment: Column, place: Column) -> Column:
        stays = F.array_contains("fixed", F.concat_ws("/", place, segment))
        return F.when(stays & (segment != "#"), segment).otherwise("*")

    named = materialize(
        shapes.join(fixed.hint("rebalance"), "host", "left").withColumn("fixed", F.coalesce("fixed", F.array().cast("array<string>")))
        .select("host", "shape", F.transform("shape", general).alias("template"), "labelled", "blocked"), "url-templates")
    templates = named.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    anywhere = templates.groupBy(F.lit("").alias("host"), "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    everywhere = _smoothed(anywhere.withColumn("share", F.lit(0.0))).select("template", "share")
    shares = _smoothed(templates.join(everywhere.hint("rebalance"), "template"))
    return named.join(shares.hint("rebalance"), ["host", "template"]).select(
        "host", "shape", (F.col("share") >= MAX_BLOCKED).alias("rejected"))


def _smoothed(templates: DataFrame) -> DataFrame:
    """``host``, ``template`` and the ``share`` of blocked addresses down the host's tree, from the given one on."""
    depth = F.explode(F.sequence(F.lit(0), F.size("template")))
    paths = templates.withColumn("depth", depth).withColumn("branch", F.slice("template", F.lit(1), F.col("depth")))
    branches = paths.groupBy("host", "branch").agg(F.sum("labelled").alias("of"), F.sum("blocked").alias("hits"))
    chain = paths.select("host", "template", "share", "depth", "branch").join(branches.hint("rebalance"), ["host", "branch"]).groupBy(
        "host", "template", "share").agg(F.array_sort(F.collect_list(F.struct("depth", "of", "hits"))).alias("branches"))

    def down(share: Column, branch: Column) -> Column:
        expected = share * branch["of"]
        # Compared without a division, so that a parent without exceptions is left at the first one.
        differs = (branch["hits"] - expected) ** 2 > CHANCE * expected * (1 - share)
        return F.when(differs, (branch["hits"] + PRIOR * share) / (branch["of"] + PRIOR)).otherwise(share)

    return chain.select("host", "template", F.aggregate("branches", F.col("share"), down).alias("share"))
