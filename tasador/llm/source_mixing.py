"""Mixing sources to target weights by Pfair scheduling.

Each source's documents form blocks.  A source with weight w must place its
block i between the release time floor(i / w) and the deadline ceil((i + 1) / w).
Of the released blocks the one with the earliest deadline goes next.  At every
point each source is then less than one block away from its target.

Weights are whole parts of a frame, such as 3 of 100 places.  After one frame all
sources have exactly their parts, so one frame's order serves for the whole
corpus, and each document's place follows from its number within its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.config import checkpointed
from tasador.llm.row_numbers import PARTS, numbered

#: A recipe names this many sources at most; it is sent to every task.
MOST_SOURCES = 10_000

FRAME_ORDER = """
aggregate(
  sequence(0, places - 1),
  struct(transform(recipe, r -> 0) AS done, cast(array() AS array<int>) AS turns),
  (state, now) -> transform(
    array(array_min(transform(
      filter(sequence(0, size(recipe) - 1),
             i -> state.done[i] < recipe[i].parts AND state.done[i] * places <= (now + 1) * recipe[i].parts - 1),
      i -> struct(-((-(state.done[i] + 1) * places) div recipe[i].parts) AS deadline, i AS source)))),
    next -> struct(
      transform(state.done, (n, i) -> n + if(i = next.source, 1, 0)) AS done,
      concat(state.turns, array(next.source)) AS turns))[0],
  state -> state.turns)
"""


def source_key(source="source"):
    """The source as text that is never null, so that rows without one form a source too."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def damped_recipe(docs: DataFrame, exponent: float = 0.5, places: int = 1000) -> DataFrame:
    """(source_key, parts): weights that grow with a power of each source's documents.

    An exponent of 1 keeps the corpus as it is, 0 treats all sources alike; between
    them small sources are heard early and large ones do not drown them.  Every
    source gets one of about ``places`` places at least.
    """
    counts = docs.groupBy(source_key().alias("source_key")).agg(F.count("*").alias("n"))
    power = F.pow("n", F.lit(exponent))
    total = counts.agg(F.sum(power)).first()[0] or 1.0
    return counts.select("source_key", F.greatest(F.lit(1), F.round(power * places / total)).cast("int").alias("parts"))


def frame_slots(recipe: DataFrame) -> DataFrame:
    """(source_key, parts, places, slots): each source's places in a frame, in order."""
    listed = recipe.groupBy().agg(F.array_sort(F.collect_list(F.struct("source_key", "parts"))).alias("recipe"),
                                  F.sum("parts").cast("int").alias("places"))
    turns = (listed.where("places > 0").withColumn("turns", F.expr(FRAME_ORDER))
             .select("recipe", "places", F.posexplode("turns").alias("slot", "source")))
    return (turns.groupBy(F.expr("recipe[source].source_key").alias("source_key"),
                          F.expr("recipe[source].parts").alias("parts"), "places")
            .agg(F.array_sort(F.collect_list("slot")).alias("slots")))


def mixed(docs: DataFrame, recipe: DataFrame | None = None, block_rows: int = 16,
          name: str = "mix_position") -> DataFrame:
    """``docs`` with the column ``name``: read in this order, sources keep to their weights.

    ``recipe`` has source_key (see ``source_key``) and parts, whole numbers above 0;
    without it ``damped_recipe`` is taken.  Every document keeps its place in the
    output exactly once.  Where a source has run out, its places stay empty and the
    others go on in the same proportions.  Documents of a source come in the order
    of a hash of their ids.  Sources missing in ``recipe`` are an error.  Needs the
    columns doc_id and source; all others stay as they are, and an earlier
    column ``name`` is replaced.
    """
    docs = docs.drop(name)
    recipe = checkpointed(damped_recipe(docs) if recipe is None else recipe)
    if recipe.count() > MOST_SOURCES:
        raise ValueError(f"a recipe names at most {MOST_SOURCES} sources; group small ones first")
    slots = F.broadcast(checkpointed(frame_slots(recipe)))
    # In a struct, the documents' columns cannot clash with those of the search.
    keyed = docs.select("doc_id", source_key().alias("source_key"), F.struct("*").alias("doc"))
    rows = numbered(keyed, "source_key", [F.xxhash64("doc_id"), "doc_id"],
                    f"pmod(xxhash64(doc_id, 1), {PARTS})", "number")
    placed = rows.join(slots, "source_key", "left")
    slot = F.expr(f"(number div {block_rows} div parts) * places + "
                  f"slots[cast(number div {block_rows} % parts AS int)]")
    position = F.when(F.col("parts").isNull(),
                      F.raise_error(F.concat(F.lit("no weight for source "), F.col("source_key")))
                      ).otherwise(slot * block_rows + F.col("number") % block_rows)
    return placed.select("doc.*", position.cast("long").alias(name))
