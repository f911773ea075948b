"""Replace PII and secrets with surrogate values, consistently across a corpus.

Detects email addresses, phone, card, account and social security numbers, IP addresses, keys,
passwords, and names that follow a title or begin with a common given name.

- **Coreference.** An entity maps to the same surrogate everywhere, regardless of spacing or case.
  Given and family names are separate entities, so "Ms Weber" stays consistent with "Anna Weber".
- **Uniqueness.** No two entities share a surrogate, and no surrogate equals a real entity in the
  corpus. Collisions are retried with a new candidate.

Intermediate tables contain keyed hashes and surrogates, never the original values.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from foldspar.llm import surrogates
from foldspar.llm.corpus import (
    BitmapFilter,
    Materialiser,
    doc_id_col,
    apply_text_udf,
    spare_name,
    text_col,
    working_tables,
)
from foldspar.llm.entities import Mention, find_mentions
from foldspar.operators.joins import union_all
from foldspar.storage import materialize

_ENTITY_ARROW_TYPE = pa.struct(
    {"tag": pa.string(), "kind": pa.string(), "form": pa.string()}
)
_PROPOSAL_ARROW_TYPE = pa.struct({"surrogate": pa.string(), "claim": pa.string()})
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "stop": pa.int32()}
)
_RESULT_ARROW_TYPE = pa.struct(
    {"text": pa.string(), "replaced": pa.list_(_SPAN_ARROW_TYPE)}
)
_ENTITIES_SCHEMA = "array<struct<tag: string, kind: string, form: string>>"
_PROPOSAL_SCHEMA = "struct<surrogate: string, claim: string>"
_SPANS_SCHEMA = "array<struct<kind: string, start: int, stop: int>>"
_RESULT_SCHEMA = f"struct<text: string, replaced: {_SPANS_SCHEMA}>"


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize ``text`` and add ``replaced``, the kind and character span of each surrogate.

    All rows are preserved, including those with a null id, and duplicate rows get identical output.
    Null texts and texts without entities are unchanged. If two entities propose the same
    surrogate, it is assigned to the one with the smaller keyed hash.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    spark = docs.sparkSession
    row_key = xxhash64(doc_id_col(), text_col())
    detected_entities = apply_text_udf(
        spark, partial(_detect_entities, key), _ENTITIES_SCHEMA
    ).alias("found")
    with working_tables(spark) as materialize_temp:
        row_entities = materialize_temp(
            docs.select(row_key.alias("row"), detected_entities).select(
                "row", inline("found")
            )
        )
        entities = materialize_temp(
            row_entities.groupBy("tag", "kind").agg(F.max("form").alias("form"))
        )
        row_surrogates = materialize(
            row_entities.join(
                _assign_surrogates(entities, key, materialize_temp), "tag"
            )
            .groupBy("row")
            .agg(collect_set(struct("tag", "surrogate")).alias("pairs"))
        )

    row_col, pairs_col, result_col = map(spare_name, ("row", "pairs", "result"))
    candidate_docs, clean_docs = BitmapFilter(row_surrogates, col("row")).split(
        docs, row_key
    )
    rewrite_udf = arrow_udf(
        lambda texts, pairs: _rewrite_texts(key, texts, pairs), _RESULT_SCHEMA
    )
    rewritten_docs = (
        candidate_docs.join(
            row_surrogates.toDF(row_col, pairs_col), row_key == col(row_col), "left"
        )
        .withColumn(result_col, rewrite_udf(make_valid_utf8(text_col()), pairs_col))
        .drop(row_col, pairs_col)
    )
    output_columns = {
        "text": coalesce(col(result_col)["text"], col("text").cast("string")),
        "replaced": coalesce(col(result_col)["replaced"], array().cast(_SPANS_SCHEMA)),
    }
    return (
        rewritten_docs.union(clean_docs.withColumn(result_col, lit(None)))
        .withColumns(output_columns)
        .drop(result_col)
    )


def _detect_entities(key: bytes, texts: pa.Array) -> pa.Array:
    def to_entity(mention: Mention) -> tuple[str, str, str]:
        tag = surrogates.compute_entity_tag(key, mention.kind, mention.value)
        return tag, mention.kind, surrogates.infer_format(mention)

    entities = [
        sorted(set(map(to_entity, mentions))) for mentions in find_mentions(texts)
    ]
    return pa.array(entities, pa.list_(_ENTITY_ARROW_TYPE))


def _assign_surrogates(
    entities: DataFrame, key: bytes, materialize_temp: Materialiser
) -> DataFrame:
    """Assign a unique ``surrogate`` to each entity, retrying on collisions.

    Collisions are detected on ``claim``, the tag a candidate would have if it were a real value.
    """
    pending = entities
    assignments = []
    real_tags = entities.select(col("tag").alias("claim"))
    for attempt in count():
        reserved_tags = union_all(
            [real_tags, *(df.select("claim") for df in assignments)]
        )
        propose_udf = arrow_udf(
            partial(_propose_surrogates, key, attempt), _PROPOSAL_SCHEMA
        ).asNondeterministic()
        proposals = pending.withColumn("proposal", propose_udf("tag", "kind", "form"))
        accepted = materialize_temp(
            proposals.select("tag", "proposal.*")
            .join(reserved_tags, "claim", "left_anti")
            .groupBy("claim", "surrogate")
            .agg(F.min("tag").alias("tag"))
        )
        assignments.append(accepted)
        pending = materialize_temp(pending.join(accepted, "tag", "left_anti"))
        if pending.isEmpty():
            return union_all(assignments).select("tag", "surrogate")


def _propose_surrogates(key, attempt, tags, kinds, forms):
    def build_proposal(tag: str, kind: str, form: str) -> tuple[str, str]:
        surrogate = surrogates.propose_surrogate(key, tag, kind, form, attempt)
        return surrogate, surrogates.compute_entity_tag(key, kind, surrogate)

    columns = (column.to_pylist() for column in (tags, kinds, forms))
    return pa.array(list(map(build_proposal, *columns)), _PROPOSAL_ARROW_TYPE)


def _rewrite_texts(key: bytes, texts: pa.Array, pairs: pa.Array) -> pa.Array:
    results = []
    for text, row_pairs, mentions in zip(
        texts.to_pylist(), pairs.to_pylist(), find_mentions(texts)
    ):
        surrogate_by_tag = {pair["tag"]: pair["surrogate"] for pair in row_pairs or []}
        parts, spans, cursor, shift = [], [], 0, 0
        for start, stop, kind, value, _ in mentions:
            surrogate = surrogate_by_tag[
                surrogates.compute_entity_tag(key, kind, value)
            ]
            replacement = surrogates.match_formatting(text[start:stop], kind, surrogate)
            parts += text[cursor:start], replacement
            spans.append((kind, start + shift, start + shift + len(replacement)))
            cursor = stop
            shift = shift + len(replacement) - (stop - start)
        results.append(("".join([*parts, text[cursor:]]) if spans else None, spans))
    return pa.array(results, _RESULT_ARROW_TYPE)
