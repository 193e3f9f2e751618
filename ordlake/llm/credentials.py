"""Finding credentials in texts through a trigram inverted index.

Every rule is a regular expression. From it follows a Boolean trigram query: the
three-letter pieces that any match must contain. Postings (trigram -> texts) are
intersected by that query, and only the remaining candidates meet the expression.
Rules without mandatory trigrams, such as long runs of hex digits, scan every text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _parser as regex_tree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordlake.llm.tables import settle

BREAK = "\0"  # stands between pieces of a match that need not be neighbours
MOST_PATHS = 64  # an expression with more alternatives than this scans fully


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates; ``keep`` says which of the found strings count."""

    kind: str
    pattern: str
    keep: Callable[[Column], Column] | None = None


_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

RULES = (
    Rule("assign", _ASSIGN, lambda found: F.length(F.regexp_extract(found, _ASSIGN, 2)) >= 6),
    Rule("access", r"AKIA[A-Z0-9]+", lambda found: F.length(found) >= 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


def literal_paths(nodes) -> list[str]:
    """The literal text that a match has along each alternative of a parsed expression."""
    paths = [""]
    for op, arg in nodes:
        kind = str(op)
        if kind == "LITERAL":
            step = [chr(arg).lower()]
        elif kind == "SUBPATTERN":
            step = literal_paths(arg[-1])
        elif kind == "BRANCH":
            step = [path for branch in arg[1] for path in literal_paths(branch)]
        elif kind.endswith("_REPEAT"):
            least, most, inner = arg
            once = literal_paths(inner)
            step = ["", *once] if (least, most) == (0, 1) else [(path + BREAK) * min(least, 2) or BREAK for path in once]
        else:
            step = [""] if kind == "AT" else [BREAK]
        paths = [*dict.fromkeys(a + b for a, b in product(paths, step))]
        if len(paths) > MOST_PATHS:
            return [BREAK]
    return paths


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a match holds all trigrams of at least one set.

    Empty when the expression has an alternative without any mandatory trigram.
    """
    sets = {
        frozenset(piece[i : i + 3] for piece in path.split(BREAK) for i in range(len(piece) - 2))
        for path in literal_paths(regex_tree.parse(pattern))
    }
    smallest = [s for s in sets if not any(other < s for other in sets)]
    return [] if frozenset() in sets else sorted(smallest, key=sorted)


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, key of a text that holds it), for the trigrams that rules can ask for.

    Equal texts share one key, so copies are posted once.
    """
    texts = docs.select(text_key(F.col("text")).alias("key"), F.lower("text").alias("low"))
    held = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams)))
    return texts.select("key", F.explode(held).alias("trigram")).distinct()


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(key, kinds): the indexed rules whose trigram query a text satisfies."""
    asked = [
        (rule.kind, f"{rule.kind}-{i}", trigram, len(needed))
        for rule in rules
        for i, needed in enumerate(trigram_query(rule.pattern))
        for trigram in sorted(needed)
    ]
    postings = trigram_postings(docs, sorted({trigram for _, _, trigram, _ in asked}))
    queries = F.lit(None)
    for trigram in sorted({t for _, _, t, _ in asked}):
        matching = F.array(*(F.struct(F.lit(k).alias("kind"), F.lit(a).alias("path"), F.lit(n).alias("needed")) for k, a, t, n in asked if t == trigram))
        queries = F.when(F.col("trigram") == trigram, matching).otherwise(queries)
    met = postings.select("key", F.explode(queries).alias("q")).groupBy("key", "q.kind", "q.path", "q.needed").count()
    return met.where("count = needed").groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def blocks(values: Column) -> Column:
    """An array cut into about as many blocks as each has elements; none if it is empty.

    Work that copies what it has so far stays short when it starts again with each block.
    """
    size = F.ceil(F.sqrt(F.size(values))).cast("int")
    cut = bound(size, lambda size: F.transform(F.sequence(F.lit(1), F.size(values), size), lambda first: F.slice(values, first, size)))
    return F.when(F.size(values) > 0, cut).otherwise(F.slice(F.array(values), 1, 0))


def running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of positive integers, by ``step`` (a sum or a maximum)."""

    def along(own: Column, start: Column) -> Column:
        add = lambda done, value: F.concat(done, F.array(step(F.element_at(done, -1), value)))
        return F.aggregate(own, F.array(start), add, lambda done: F.slice(done, 2, F.size(done)))

    def of_blocks(cut: Column) -> Column:
        totals = F.transform(cut, lambda own: F.aggregate(own, F.lit(0), step))
        before = F.concat(F.array(F.lit(0)), along(totals, F.lit(0)))
        return bound(before, lambda before: F.flatten(F.transform(cut, lambda own, i: along(own, F.get(before, i)))))

    return bound(values, lambda values: bound(blocks(values), of_blocks))


def spans(text: Column, rule: Rule) -> Column:
    """(start, end) of each match in code points, end exclusive, from left to right."""

    def of_matches(found: Column) -> Column:
        between = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found))
        ends = running(F.zip_with(between, found, lambda gap, match: F.length(gap) + F.length(match)), lambda a, b: a + b)
        return F.zip_with(ends, found, lambda end, match: F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("found")))

    every = bound(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), of_matches)
    return F.filter(every, lambda s: rule.keep(s["found"])) if rule.keep else every


def search(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(row, secrets): each row of ``docs`` whole, and every secret in its text.

    A secret is (start, rank, kind, end), sorted by start, then by the order of ``rules``.
    Offsets count code points; end is exclusive. A null text holds nothing.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    indexed = {rule.kind for rule in rules if trigram_query(rule.pattern)}
    texts = docs.select(text.alias("text"))
    found = settle(candidates(texts, tuple(r for r in rules if r.kind in indexed)))
    looked = docs.select(F.struct("*").alias("row"), text.alias("text"), text_key(text).alias("key")).join(found, "key", "left")
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def secrets_of(rank: int, rule: Rule) -> Column:
        due = F.array_contains("kinds", rule.kind) if rule.kind in indexed else F.col("text").rlike(rule.pattern)
        span = lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), s["end"].alias("end"))
        return F.when(due, F.transform(spans(F.col("text"), rule), span)).otherwise(none)

    parts = [secrets_of(rank, rule) for rank, rule in enumerate(rules)]
    return looked.select("row", F.array_sort(F.concat(*parts)).alias("secrets"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, secrets) of every row, see ``search``; repeated rows and null ids included."""
    return search(docs.select("doc_id", "text"), rules).select("row.doc_id", "secrets")


def listed(secrets: Column | str) -> Column:
    """``kind:start:end`` of each secret, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace every secret in the texts by ``mark``; overlapping ones become one mark.

    All rows and columns of ``docs`` come back; texts without secrets, null ones
    included, are unchanged. A column ``n_chars`` is kept equal to the text's length
    where the text changes.
    """
    text = F.col("row.text")

    def replaced(own: Column) -> Column:
        # Counting code points from the start of a long text for each secret would take too long.
        first, last = F.get(own, F.lit(0))["at"], F.element_at(own, -1)["start"]
        cut = lambda part: F.transform(own, lambda c: F.concat(F.substring(part, c["at"] - first + 1, c["start"] - c["at"]), F.lit(mark)))
        return F.array_join(bound(F.substring(text, first + 1, last - first), cut), "")

    def without(reached: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), F.slice(reached, 1, F.size(reached) - 1))  # where text goes on after earlier secrets
        cuts = F.zip_with(F.col("secrets.start"), before, lambda start, at: F.struct(start.alias("start"), at.alias("at")))
        apart = F.filter(cuts, lambda c: c["start"] >= c["at"])
        rest = F.substring(text, F.element_at(reached, -1) + 1, F.length(text))
        return F.concat(F.array_join(bound(apart, lambda apart: F.transform(blocks(apart), replaced)), ""), rest)

    clean = F.when(F.size("secrets") > 0, bound(running(F.col("secrets.end"), lambda a, b: F.greatest(a, b)), without))
    changed = search(docs, rules).select("row", clean.alias("clean"))
    new = {"text": F.coalesce("clean", text)}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length("clean").cast(docs.schema["n_chars"].dataType), F.col("row.n_chars"))
    return changed.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
