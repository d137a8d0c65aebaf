"""Pseudonymise PII with keyed surrogates. Uses DataFrame operations only.

Each distinct entity in the corpus maps to one surrogate, which preserves referential integrity within and across
documents. A surrogate that collides with a real entity or another surrogate is regenerated, so distinct entities stay
distinct. Known given names are instead permuted within their script and gender. Other names are sampled from pools of
real names; for a given name, the pool is selected by the gender of the titles that precede it.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotatlas.llm import surrogates
from lotatlas.llm.corpus import (
    join_with_auto_broadcast,
    create_literal_table,
    select_texts,
)
from lotatlas.llm.crowded_formats import assign_unused_surrogates
from lotatlas.llm.pii_entities import (
    GIVEN_NAMES,
    given_names_after_titles,
    classify_mention,
    may_have_mentions,
    mention_pattern,
    entity_type_field,
)
from lotatlas.llm.salting import salted_join
from lotatlas.llm.surrogates import MAX_FORMAT_PRESERVING_ATTEMPTS
from lotatlas.workspace import scratch, stage


def find_mentions(texts: DataFrame) -> DataFrame:
    """Extract each `mention` from `select_texts` output, with its `doc_id`, index `number`, `kind` and entity `value`."""
    text = F.col("text")
    matches = F.when(
        may_have_mentions(text), F.regexp_extract_all(text, mention_pattern(text), 0)
    )
    mentions = texts.select("doc_id", F.posexplode(matches).alias("number", "mention"))
    normalised_value = F.call_function(
        "translate",
        F.lower("mention"),
        entity_type_field(F.col("kind"), "layout"),
        F.lit(""),
    )
    return mentions.withColumn("kind", classify_mention(F.col("mention"))).withColumn(
        "value", normalised_value
    )


def _infer_genders(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return (`kind`, `value`, `role`) for given names that follow titles, with the titles' majority gender as `role`."""
    docs_with_names = stage(
        mentions.filter("kind = 'name'").select("doc_id").distinct(),
        "documents-with-names",
    )
    map_args = (
        arg
        for role in ("female", "male")
        for arg in (F.lit(role), given_names_after_titles("text", role))
    )
    names_by_role = join_with_auto_broadcast(
        texts, docs_with_names, "left_semi"
    ).select(F.explode(F.create_map(*map_args)).alias("role", "names"))
    votes = names_by_role.select("role", F.explode("names").alias("name")).groupBy(
        F.lower("name").alias("value")
    )
    return votes.agg(
        F.lit("name").alias("kind"), F.mode("role", deterministic=True).alias("role")
    )


def _given_name_cycles(spark: SparkSession, key: str) -> DataFrame:
    """Map each known given name to the next one of the same script and gender, in a key-dependent cyclic order."""
    rows = [
        (name.lower(), *group)
        for group, names in GIVEN_NAMES.items()
        for name in names.split()
    ]
    names = create_literal_table(
        spark, rows, "value string, script string, gender string"
    )
    window = Window.partitionBy("script", "gender").orderBy(
        surrogates.keyed_digest(key, F.col("value"))
    )
    next_name = F.coalesce(F.lead("value").over(window), F.first("value").over(window))
    return names.select(
        F.lit("name").alias("kind"), "value", next_name.alias("surrogate")
    )


def _with_candidate_surrogates(
    entities: DataFrame, key: str, attempt: int
) -> DataFrame:
    """Add each entity's candidate `surrogate` for the given attempt."""
    seed = surrogates.keyed_digest(
        key, F.concat_ws(" ", "kind", F.lit(str(attempt)), "value")
    )
    surrogate_args = F.col("value"), F.col("seed"), attempt
    surrogate = F.coalesce(
        surrogates.pick_name_from_pool(F.col("role"), *surrogate_args),
        surrogates.propose_surrogate(F.col("kind"), *surrogate_args),
    )
    return entities.withColumn("seed", seed).select(
        "kind", "value", "role", surrogate.alias("surrogate")
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Return (`kind`, `value`, `surrogate`) for the staged `entities` (`kind`, `value`, `role`) and known given names.

    Surrogates are unique within a kind. When candidates collide, the entity with the smallest `value` takes priority.
    Entities that keep colliding are assigned unused values of their format, and change format only if it is exhausted.
    """
    assignments = [_given_name_cycles(entities.sparkSession, key)]

    def get_reserved_values() -> DataFrame:
        return reduce(
            DataFrame.union,
            [df.drop("value") for df in assignments]
            + [entities.select("kind", "value")],
        )

    def resolve_collisions(candidates: DataFrame) -> DataFrame:
        """Record the non-colliding `candidates` in `assignments` and return the entities that were rejected."""
        # Reserved values get a null `value`, which sorts first and so takes priority over every candidate.
        combined = candidates.unionByName(
            get_reserved_values(), allowMissingColumns=True
        )
        rank = F.row_number().over(
            Window.partitionBy("kind", "surrogate").orderBy("value")
        )
        ranked = stage(
            combined.withColumn("has_won", rank == 1).filter("value IS NOT NULL"),
            "surrogates",
        )
        assignments.append(ranked.filter("has_won").drop("has_won", "role"))
        return ranked.filter("NOT has_won").select("kind", "value", "role")

    def assign_unused_values(unassigned: DataFrame) -> DataFrame:
        """Assign unused values of each entity's format where available, and return the entities still unassigned."""
        has_pool = surrogates.pick_name_from_pool(
            F.col("role"), F.col("value"), F.lit(""), MAX_FORMAT_PRESERVING_ATTEMPTS
        ).isNotNull()
        while True:
            rejected = resolve_collisions(
                assign_unused_surrogates(
                    unassigned.filter(~has_pool), get_reserved_values(), key
                )
            )
            unassigned = unassigned.join(
                assignments[-1], ["kind", "value"], "left_anti"
            )
            if rejected.isEmpty():
                return unassigned

    pending = entities.join(F.broadcast(assignments[0]), ["kind", "value"], "left_anti")
    for attempt in count():
        if attempt == MAX_FORMAT_PRESERVING_ATTEMPTS:
            pending = assign_unused_values(pending)
        pending = resolve_collisions(_with_candidate_surrogates(pending, key, attempt))
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Return each document's pseudonymised `text`, the mention count `n_replaced`, and the distinct mention `kinds`.

    Kinds are defined in `pii_entities`. A surrogate preserves the script, case and punctuation of its mention. Except
    for given names, it also preserves the length, and grows only if all values of that format are in use. Results are
    deterministic for the same `key` and corpus. The key appears in query plans, so event logs must be protected like
    the key itself. `n_replaced` is 0 for texts without mentions, including null and empty ones. See `lotatlas.llm`
    for how irregular rows are handled.
    """
    if not key:
        raise ValueError("A secret key is needed.")
    texts = select_texts(docs)
    # Staged tables that contain raw PII are deleted when this block exits.
    with scratch(docs.sparkSession) as stage_output:
        mentions = stage(find_mentions(texts), "mentions")
        entities = (
            mentions.groupBy("kind", "value")
            .count()
            .join(_infer_genders(texts, mentions), ["kind", "value"], "left")
        )
        role = F.coalesce("role", F.when(F.col("kind") == "name", "family"))
        entities = stage(entities.withColumn("role", role), "entities")
        entity_key = F.concat_ws(" ", "kind", "value").alias("entity")
        assignments = assign_surrogates(entities, key).select(entity_key, "surrogate")
        counts = entities.select(entity_key, "count")
        joined = salted_join(
            mentions.select("*", entity_key),
            assignments,
            "entity",
            "doc_id",
            counts=counts,
        )
        replacement = surrogates.apply_mention_format(
            F.col("mention"), F.col("kind"), F.col("surrogate")
        ).alias("written")
        edits = joined.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(F.struct("number", replacement)))[
                "written"
            ].alias("replacements"),
            F.sort_array(F.collect_set("kind")).alias("kinds"),
        )
        edits = stage_output(edits, "replacements")

    texts_with_edits = join_with_auto_broadcast(
        texts,
        edits,
        extra_bytes=2 * F.octet_length(F.to_json(F.struct("replacements", "kinds"))),
    )
    segments = F.split("text", mention_pattern(F.col("text")))
    replaced_text = F.array_join(
        F.zip_with(
            segments,
            "replacements",
            lambda segment, surrogate: F.concat_ws("", segment, surrogate),
        ),
        "",
    )
    return texts_with_edits.select(
        "doc_id",
        F.when(F.col("replacements").isNotNull(), replaced_text)
        .otherwise(F.col("text"))
        .alias("text"),
        F.coalesce(F.array_size("replacements"), F.lit(0)).alias("n_replaced"),
        F.coalesce("kinds", F.array().cast("array<string>")).alias("kinds"),
    )
