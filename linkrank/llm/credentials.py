"""Finding and masking credentials in whole texts.

All rules share one automaton (`linkrank.llm.automaton`), which marks where
matches begin in a single pass over a text's bytes. Only at those places does a
rule's own expression run, to find where the match ends.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.automaton import Automaton, compile_patterns


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match whose `group` is shorter than `least` characters is passed over.

    `pattern` is what the automaton looks for. `rest` must follow it and belongs
    to the secret; it may use the full syntax of regular expressions.
    """

    kind: str
    pattern: str
    any_case: bool = False
    group: int = 0
    least: int = 0
    rest: str = ""


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        any_case=True, group=2, least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: What may stand between the lines of a key: white space, also escaped, quotes and comment marks.
_BETWEEN = r"""(?:\s|\\[nrt]|["'>#*|+,])*+"""
#: The header lines of a key, then all up to its END line or, without one, as far as its base64 text goes.
_KEY_BODY = (
    rf"(?:{_BETWEEN}[A-Z][A-Za-z-]*+:\x20[^\r\n\\]*+)*+"
    r"(?:[^-]*+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:(?:{_BETWEEN}[A-Za-z0-9+/=]{{20,}}+)++(?:\r?\n[A-Za-z0-9+/]++=*+(?=\s*?(?:\n|\Z)))?)?)"
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY( BLOCK)?-----", rest=_KEY_BODY),
    Rule("github", r"(gh[pousr]_|github_pat_)", rest=r"[A-Za-z0-9_]{36,}"),
    Rule("gitlab", r"glpat-", rest=r"[A-Za-z0-9_-]{20,}"),
    Rule("slack", r"xox[abeoprs]-", rest=r"[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza", rest=r"[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_", rest=r"[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ", rest=r"[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*"),
)


@lru_cache(maxsize=4)
def _compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, list[re.Pattern]]:
    automaton = compile_patterns([(rule.pattern, rule.any_case) for rule in rules])
    return automaton, [re.compile((r.pattern + r.rest).encode(), re.I if r.any_case else 0) for r in rules]


def find_spans(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then by the order of the rules.

    Matches of one kind are leftmost and do not overlap; a match that is passed
    over still uses up its characters. Different kinds may overlap.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    automaton, patterns = _compiled(rules)
    after, found = [0] * len(rules), []
    for start, kinds in automaton.starts(data):
        for k in kinds:
            if start >= after[k]:
                match = patterns[k].match(data, start)
                if not match:
                    continue
                after[k] = match.end()
                if match.end(rules[k].group) - match.start(rules[k].group) >= rules[k].least:
                    found.append((rules[k].kind, start, match.end()))
    if found and len(data) != len(text):
        at, points, chars = 0, {}, 0
        for edge in sorted({edge for _, *edges in found for edge in edges}):
            chars += len(data[at:edge].decode("utf-8", "surrogatepass"))
            at, points[edge] = edge, chars
        found = [(kind, points[start], points[end]) for kind, start, end in found]
    return found


def masked(text: str | None, rules: tuple[Rule, ...] = RULES) -> str | None:
    """The text with every secret replaced by its kind in angle brackets; overlapping ones count as one."""
    parts, at = [], 0
    for kind, start, end in find_spans(text, rules):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return text if not parts else "".join([*parts, text[at:]])


def _text_function(each: Callable[[str | None], str | None]) -> Callable[[Column], Column]:
    @F.pandas_udf(T.StringType())
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([each(text) for text in texts], dtype=object)

    return apply


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans): each document's secrets as "kind:start:end", comma-joined.

    Offsets count code points and the end is exclusive. A text that is null,
    empty or free of secrets gives an empty string. Repeated rows stay as they
    are, other columns are ignored, and an empty table gives no rows.
    """
    spans = _text_function(lambda text: ",".join(f"{k}:{s}:{e}" for k, s, e in find_spans(text, rules)))
    return docs.select("doc_id", spans(F.col("text").cast("string")).alias("spans"))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same rows and columns, with the secrets in `text` masked; null texts stay null."""
    return docs.withColumn("text", _text_function(lambda text: masked(text, rules))(F.col("text").cast("string")))


def span_digest(found: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) of `secret_spans` rows.

    base_sha256 is taken over the spans of the three base kinds alone, joined as in `spans`.
    """
    kinds = [rule.kind for rule in BASE_RULES]
    each = F.filter(F.split("spans", ","), lambda span: F.split_part(span, F.lit(":"), F.lit(1)).isin(kinds))
    count = lambda kind: F.size(F.filter("base", lambda span: span.startswith(f"{kind}:"))).cast("long")
    return found.withColumn("base", each).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(F.array_join("base", ","), 256).alias("base_sha256"), "spans",
    )
