"""Detect credentials in text, using a random forest to filter out false positives.

High-recall patterns match every long token, every assigned value that is quoted on one line or
meets a minimum length, every value assigned to a credential name, and every password in a URL.
Most candidates are checksums, ids, placeholders or long words, so a random forest trained on
manually labelled findings classifies them. The scan uses only DataFrame functions and Spark ML,
so it runs entirely in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    inline,
    length,
    lit,
    md5,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    struct,
)

from vicinal.llm.rows import or_empty
from vicinal.llm.sampling import sample_by_hash
from vicinal.llm.secret_features import (
    CREDENTIAL_WORDS,
    LONGEST_WORD,
    SHORTEST_WORD,
    build_finding_features,
)
from vicinal.plans.scratch import materialize, resolve_output_dir
from vicinal.plans.sizing import num_cores

FINDING_COLUMNS = ("value", "before", "after", "path")

_ASSIGNMENT = r"""[=:](?!//)[ \t]{0,8}["']?(?:(?:Basic|Bearer) )?+"""
_QUOTED = r"""(?:(?<=")(?:[^"\\\n]++|\\.)++(?=")|(?<=')(?:[^'\\\n]++|\\.)++(?='))"""
_URL_PASSWORD = r"(?=:)(?<=://[^\s/:@]{0,64}):[^\s/@]++(?=@)"


@dataclass(frozen=True)
class CandidateRules:
    """Candidate extraction settings. Quoted values and credential values match at any length.

    :param least_token_chars: minimum length for a token to match in any context.
    :param least_value_chars: minimum length for an unquoted value assigned to any name.
    :param context_chars: number of context characters to read on each side of a candidate.
    """

    least_token_chars: int = 16
    least_value_chars: int = 8
    context_chars: int = 48

    def patterns(self) -> tuple[str, str]:
        """Return two regexes, matched separately so quoted values do not hide nested matches."""
        value = rf"""[^\s"'`,;=][^\s"'`,;]{{{self.least_value_chars - 1},}}+"""
        credential_name = rf"(?i:{'|'.join(CREDENTIAL_WORDS.split())})[\w.-]{{0,{self.context_chars}}}"
        after_name = rf"""(?=[=:])(?<={credential_name}["']?\]?[ \t]{{0,8}})"""
        short_value = (
            rf"""{after_name}{_ASSIGNMENT}(?!{_QUOTED})[^\s"'`,;=][^\s"'`,;]*+"""
        )
        # A trailing equals sign is base64 padding, unless it assigns a value to a long name.
        padding = rf"""(?:(?!{short_value})=(?!["']?{value})=?)?"""
        token = rf"(?<![\w+/-])[\w+/-]{{{self.least_token_chars},}}+{padding}"
        # A short value ending in a colon is the key of the next value, as in ``auth: pwd: value``.
        return (
            rf"{_URL_PASSWORD}|{_ASSIGNMENT}{value}|{short_value}(?<!:)|{token}",
            _ASSIGNMENT + _QUOTED,
        )


@dataclass(frozen=True)
class SecretFilter:
    """A random forest and its training dictionary. Keeps all candidates if ``forest`` is None."""

    dictionary: Sequence[str]
    forest: RandomForestClassificationModel | None

    def score(self, findings: DataFrame) -> DataFrame:
        """Add or replace ``probability``, the probability that a finding is a real secret."""
        if self.forest is None:
            return findings.withColumn("probability", lit(1.0))
        featurized = findings.drop("probability").select(
            struct("*").alias("finding"), _feature_vector(self.dictionary)
        )
        probability = vector_to_array(col("probability"))[1].alias("probability")
        return self.forest.transform(featurized).select("finding.*", probability)


def frequent_words(docs: DataFrame, size: int = 5000) -> list[str]:
    """Return the ``size`` most frequent a-z words, for use as the filter's dictionary."""
    word_pattern = f"(?<![a-z])[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}+(?![a-z])"
    words = docs.select(
        explode(regexp_extract_all("text", lit(word_pattern), 0)).alias("word")
    )
    top_words = words.groupBy("word").count().orderBy(desc("count"), "word").limit(size)
    return [row.word for row in top_words.collect()]


def train_secret_filter(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_training_rows: int = 20_000,
    num_trees: int = 40,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretFilter:
    """Train a filter on ``findings (value, before, after, path, is_secret)``.

    Features include a value's length, its character class transitions, the fraction covered by
    ``dictionary`` words, its path and its context words. The model is fitted on at most
    ``max_training_rows`` distinct findings, sampled by hash. Unlabelled findings are skipped.
    Unless both classes are present, no model is trained and the filter keeps every candidate.
    """
    label = col("is_secret").cast("boolean").cast("double").alias("label")
    labelled = findings.select(*map(or_empty, FINDING_COLUMNS), label).dropna()
    sample = sample_by_hash(
        materialize(labelled.distinct()), max_training_rows, *labelled.columns
    )
    repartitioned = sample.repartition(num_cores(findings.sparkSession))
    training_df = materialize(
        repartitioned.select("label", _feature_vector(dictionary))
    )
    if not training_df.selectExpr("min(label) < max(label)").first()[0]:
        return SecretFilter(dictionary, None)
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    # Save and reload: a freshly fitted model holds its session, which is not always serializable.
    model_dir = resolve_output_dir(findings.sparkSession)
    classifier.fit(training_df).save(model_dir)
    return SecretFilter(dictionary, RandomForestClassificationModel.load(model_dir))


def find_candidates(
    docs: DataFrame, path: str | None = None, rules: CandidateRules = CandidateRules()
) -> DataFrame:
    """Return ``(doc_id, path, start, end, value, before, after)`` for each candidate secret.

    ``path`` names the column holding each text's source path. Offsets are in code points and
    ``end`` is exclusive. Context is limited to ``context_chars`` per side: ``after`` stops at the
    next candidate, while ``before`` includes the previous one, which may be a long name that this
    value is assigned to. A quoted value is a candidate as a whole, as are the tokens and
    assignments inside it.
    """
    text = or_empty("text")
    path_col = col(path) if path else lit(None)
    patterns = rules.patterns()
    context_chars = rules.context_chars
    match_structs = (
        struct(
            lit(index), regexp_extract_all(text, lit(pattern), 0), split(text, pattern)
        )
        for index, pattern in enumerate(patterns)
    )
    matched = docs.where(text.rlike("|".join(patterns))).select(
        col("doc_id").cast("long"),
        path_col.cast("string").alias("path"),
        md5(text).alias("digest"),
        inline(array(*match_structs)).alias("pattern", "matches", "gaps"),
    )
    doc_keys = ["doc_id", "path", "digest"]
    exploded = matched.selectExpr(
        *doc_keys,
        "pattern",
        f"""inline(transform(matches, (match, n) -> struct(
            n, match, length(gaps[n]) + length(match) AS advance,
            right(concat_ws('', get(gaps, n - 1), get(matches, n - 1), gaps[n]), {context_chars}) AS gap,
            left(gaps[n + 1], {context_chars}) AS after)))""",
    )
    with_offsets = exploded.distinct().withColumn(
        "end",
        F.sum("advance").over(Window.partitionBy(*doc_keys, "pattern").orderBy("n")),
    )
    value = regexp_replace("match", f"^{_ASSIGNMENT}", "")
    before = concat("gap", regexp_extract("match", f"^{_ASSIGNMENT}", 0))
    start = col("end") - length(value)
    finding = struct(value.alias("value"), before.alias("before"), "after")
    deduped = with_offsets.groupBy(*doc_keys, start.alias("start"), "end").agg(
        min_by(finding, "pattern").alias("finding")
    )
    return deduped.select("doc_id", "path", "start", "end", "finding.*")


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    path: str | None = None,
    threshold: float = 0.5,
    rules: CandidateRules = CandidateRules(),
) -> DataFrame:
    """Return ``(doc_id, path, start, end, value_sha256, probability)`` for each likely secret.

    Candidates with a probability below ``threshold`` are dropped. The digest identifies repeated
    secrets without exposing their values. Null and empty texts have no findings, a null path is
    treated as empty when scoring, and rows with the same id, path and text are deduplicated.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    scored = secret_filter.score(find_candidates(docs, path, rules))
    digest = sha2("value", 256).alias("value_sha256")
    # Filtering before the checkpoint would compute the features a second time.
    findings = materialize(
        scored.select("doc_id", "path", "start", "end", digest, "probability")
    )
    return findings.where(col("probability") >= threshold)


def _feature_vector(dictionary: Sequence[str]) -> Column:
    return array_to_vector(array(*build_finding_features(dictionary).values())).alias(
        "features"
    )
