"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Regexes generate overlapping candidate spans, boosted trees score them on format and context, and
scores are calibrated per kind. A span is redacted when the expected cost of a false negative
exceeds that of a false positive. Detection is one projection of built-in expressions, with no
shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.boosting import BoostedTrees
from barlake.llm.calibration import Calibration
from barlake.llm.documents import make_temp_column_names, text_or_empty
from barlake.llm.expressions import let, prefix_scan
from barlake.llm.pii_candidates import KINDS, with_candidates

# Cost of a false negative relative to a false positive, per PII kind.
MISS_COSTS = {"email": 1.5, "ip": 1.0, "card": 2.0, "phone": 1.5}
_N_FOLDS = 4


@dataclass(frozen=True)
class SpanClassifier:
    """Boosted-tree classifier for candidate spans, calibrated for each of ``KINDS``."""

    trees: BoostedTrees
    calibrations: tuple[Calibration, ...]

    @classmethod
    def fit(
        cls, annotated: DataFrame, max_candidates: int = 100_000
    ) -> "SpanClassifier":
        """Train on ``text`` and ground-truth ``spans`` (kind, start, end), as in ``pii_examples``.

        A candidate is positive if it exactly matches a ground-truth span. At most
        ``max_candidates`` are sampled, by text hash. A quarter of the texts are held out for
        calibration. Raises ``ValueError`` if there are no candidates.
        """
        texts = with_candidates(annotated.select("text", "spans"), "candidates")
        exploded = texts.select("text", "spans", F.inline_outer("candidates")).dropna(
            subset="kind"
        )
        span = F.struct(F.lit(KINDS)[F.col("kind")].alias("kind"), "start", "end")
        is_positive = F.coalesce(F.array_contains("spans", span), F.lit(False))
        examples = exploded.select(F.xxhash64("text"), "kind", "features", is_positive)
        sample = examples.orderBy(1, 2, 3, 4).limit(max_candidates).collect()
        if not sample:
            raise ValueError("The annotated texts hold no candidate span")
        text_hashes, kinds, features, labels = map(np.array, zip(*sample))
        held_out = text_hashes % _N_FOLDS == 0
        trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
        margins = trees.margins(features)
        masks = (held_out & (kinds == kind) for kind in range(len(KINDS)))
        return cls(
            trees, tuple(Calibration.fit(margins[mask], labels[mask]) for mask in masks)
        )

    def find(
        self, docs: DataFrame, miss_costs: Mapping[str, float] = MISS_COSTS
    ) -> DataFrame:
        """Add PII ``spans`` and ``redacted`` text, with placeholders such as ``[EMAIL]``.

        A span has ``kind``, ``start``, exclusive ``end`` (code points), ``probability`` and
        ``base``; spans are ordered by kind, then start. Base spans are always kept. Others are kept
        if their probability is at least 1 / (1 + miss cost) and no other span contains them.

        Rows are processed independently and without truncation, so duplicate rows and null ids need
        no special handling. Null text is treated as empty. Existing output columns are overwritten.
        """
        temp_cols = make_temp_column_names(docs, "candidates", "margins")
        margins = F.expr(
            f"transform({temp_cols[0]}, span -> {self.trees.sql('span.features')})"
        )
        thresholds = F.lit([1 / (1 + miss_costs[kind]) for kind in KINDS])
        accepted = F.filter(
            F.zip_with(*temp_cols, self._calibrated),
            lambda span: span["base"]
            | (span["probability"] >= thresholds[span["kind"]]),
        )
        scored = with_candidates(docs, temp_cols[0]).withColumn(temp_cols[1], margins)
        detected = scored.withColumn(
            "spans", let(F.sort_array(accepted, asc=False), _drop_nested_spans)
        )
        redacted = detected.withColumn("redacted", _redact(F.col("spans")))
        return redacted.withColumn("spans", _sort_and_label_spans(F.col("spans"))).drop(
            *temp_cols
        )

    def _calibrated(self, span: Column, margin: Column) -> Column:
        """Build a span struct with its calibrated probability.

        A descending sort orders by earliest start, then longest, base and most probable first.
        """
        slope = F.lit([calib.slope for calib in self.calibrations])[span["kind"]]
        intercept = F.lit([calib.intercept for calib in self.calibrations])[
            span["kind"]
        ]
        return F.struct(
            (-span["start"]).alias("earliness"),
            *(span[field].alias(field) for field in ("end", "base")),
            (1 / (1 + F.exp(-slope * margin - intercept))).alias("probability"),
            *(span[field].alias(field) for field in ("kind", "start")),
        )


def _preceding_max_ends(spans: Column) -> Column:
    """Return the running maximum of ``end``, prefixed with 0, for spans sorted by start."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def _drop_nested_spans(spans: Column) -> Column:
    return let(
        _preceding_max_ends(spans),
        lambda max_ends: F.filter(
            spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
        ),
    )


def _sort_and_label_spans(spans: Column) -> Column:
    fields = ("kind", "start", "end", "probability", "base")
    ordered = F.sort_array(
        F.transform(spans, lambda s: F.struct(*(s[f].alias(f) for f in fields)))
    )
    return F.transform(
        ordered, lambda span: span.withField("kind", F.lit(KINDS)[span["kind"]])
    )


def _redact(spans: Column) -> Column:
    """Replace spans with placeholder tags, using a character array for constant-time indexing."""
    tags = F.lit([f"[{kind.upper()}]" for kind in KINDS])

    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            return F.array_join(F.slice(chars, start + 1, length), "")

        segments = F.transform(
            spans,
            lambda span, i: F.concat(
                substring(max_ends[i], span["start"]), tags[span["kind"]]
            ),
        )
        return F.concat(
            F.array_join(segments, ""), substring(F.array_max(max_ends), F.size(chars))
        )

    redacted = let(
        F.split(text_or_empty(), ""),
        lambda chars: let(
            _preceding_max_ends(spans), lambda ends: replace_spans(chars, ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text_or_empty())
