"""Feature expressions for the classifier that filters false positives from secret candidates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    expr,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
)

from vicinal.llm.rows import or_empty
from vicinal.plans.joins import in_list_sql

SHORTEST_WORD, LONGEST_WORD = 4, 12
CREDENTIAL_WORDS = (
    "access api apikey auth authorization bearer credential credentials key pass passwd password "
    "private pwd secret token"
)

_CHARACTER_CLASSES = {
    "lower": "[a-z]",
    "upper": "[A-Z]",
    "digit": "[0-9]",
    "other": "[^a-zA-Z0-9]",
}
# Keywords near a value that indicate its type.
_CONTEXT_KEYWORDS = {
    "credential": CREDENTIAL_WORDS,
    "identifier": "build checksum commit digest etag hash id integrity md order revision serial "
    "sha trace uuid version",
    "placeholder": "changeme demo dummy example fake placeholder replace sample test todo your",
}
# Keywords in a path that indicate the file type.
_PATH_KEYWORDS = {
    "settings": "cfg conf config credentials deploy env ini prod properties secrets settings",
    "samples": "doc docs example examples fixture fixtures md mock readme sample spec test tests",
    "generated": "build cache dist lock log logs min modules sum vendor",
}
_CONTEXT_WINDOW_WORDS = 3
_MAX_RUN_LETTERS = 63


def build_finding_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Build named, non-null numeric features from ``value``, ``before``, ``after`` and ``path``."""
    value, before, after, path = map(or_empty, ("value", "before", "after", "path"))
    # Treat the value after the username in a URL as an explicit password assignment.
    before = regexp_replace(before, r"://[^\s/:@]*:\z", " password=")
    before = regexp_replace(before, r"(?:Basic|Bearer) \z", "")
    length = greatest(F.length(value), lit(1))
    features = {
        "length": F.length(value),
        "distinct_characters": size(array_distinct(split(value, ""))),
        "dictionary_coverage": _count_dictionary_letters(dictionary) / length,
        "assigned": before.rlike(r"""[=:]\s*["']?\z"""),
        "quoted": before.rlike(r"""["']\z""") & after.rlike(r"""^["']"""),
    }
    for from_name, from_class in _CHARACTER_CLASSES.items():
        for to_name, to_class in _CHARACTER_CLASSES.items():
            transitions = regexp_count(value, lit(f"{from_class}(?={to_class})"))
            features[f"{from_name}_to_{to_name}"] = transitions / length

    preceding_words = F.slice(reverse(_words(before)), 1, _CONTEXT_WINDOW_WORDS)
    context_words = concat(_words(before), _words(after))
    for category, keywords in _CONTEXT_KEYWORDS.items():
        features[f"named_as_{category}"] = _count_keywords(preceding_words, keywords)
        features[f"near_{category}"] = _count_keywords(context_words, keywords)
    for category, keywords in _PATH_KEYWORDS.items():
        features[f"path_of_{category}"] = _count_keywords(_words(path), keywords)
    return {name: feature.cast("double") for name, feature in features.items()}


def _words(text: Column) -> Column:
    """Tokenize into lowercase words, splitting ``camelCase`` and ``snake_case`` identifiers."""
    tokens = regexp_extract_all(text, lit("[A-Z]?[a-z]+|[A-Z]+(?![a-z])"), 0)
    return transform(tokens, lower)


def _count_keywords(words: Column, keywords: str) -> Column:
    return size(F.filter(words, lambda word: word.isin(keywords.split())))


def _count_dictionary_letters(dictionary: Sequence[str]) -> Column:
    """Count the letters of ``value`` in dictionary words, using one bitmask per run of letters."""
    mask_sql = f"""aggregate(
        sequence(0, length(run) - {SHORTEST_WORD}), 0L,
        (mask, start) -> aggregate(
            transform(sequence({SHORTEST_WORD}, {LONGEST_WORD}), n -> substr(run, start + 1, n)),
            mask,
            (so_far, word) -> if(
                {in_list_sql("word", list(dictionary))},
                so_far | shiftleft(shiftleft(1L, length(word)) - 1, start),
                so_far)))"""
    run_pattern = f"[a-z]{{{SHORTEST_WORD},{_MAX_RUN_LETTERS}}}"
    runs_sql = f"regexp_extract_all(lower(coalesce(value, '')), '{run_pattern}', 0)"
    return expr(
        f"aggregate({runs_sql}, 0, (total, run) -> total + bit_count({mask_sql}))"
    )
