"""Chats as training text: a role machine, a template and a loss mask.

A template says for each role what stands before and after its text, whether a
model learns that text, and which roles may precede it.  The roles are the states
of a finite-state machine: a chat is in order if each turn may follow the one
before.  Each turn becomes segments of text, each with a flag that says whether it
counts in the loss.  Control strings inside texts are escaped, so that a user's
text cannot imitate a turn, and reading back restores the texts exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """How one role's turn is written.  An empty name in ``follows`` is the start."""

    before: str
    after: str
    learned: bool
    follows: tuple[str, ...]


@dataclass(frozen=True)
class Template:
    """``turns`` by role; ``other`` writes any other role, whose name takes the place of ``%s``."""

    turns: dict[str, Turn] = field(default_factory=lambda: {
        "system": Turn("[SYS]", "[/SYS]", False, ("",)),
        "user": Turn("[INST] ", " [/INST]", False, ("", "system", "assistant")),
        "assistant": Turn("<s>", "</s>", True, ("user",)),
    })
    other: Turn = Turn("[ROLE]%s[TEXT]", "[/ROLE]", False, ())
    escape: str = "\\"

    def control_strings(self) -> list[str]:
        marks = [m.strip() for t in self.turns.values() for m in (t.before, t.after)]
        return sorted({*marks, *self.other.before.split("%s"), self.other.after})

    def escaped(self, text: Column) -> Column:
        """Double every escape sign, then put one inside every control string."""
        text = F.replace(text, F.lit(self.escape), F.lit(self.escape * 2))
        return reduce(lambda t, mark: F.replace(t, F.lit(mark), F.lit(mark[0] + self.escape + mark[1:])),
                      self.control_strings(), text)

    def unescaped(self, text: Column) -> Column:
        sign = "\\" + self.escape
        return F.regexp_replace(text, f"{sign}({sign}?)", "$1")


def by_role(template: Template, value) -> Column:
    """``value(turn)`` of the row's role, or of the template's turn for other roles."""
    result = value(template.other)
    for role, turn in template.turns.items():
        result = F.when(F.col("role") == role, value(turn)).otherwise(result)
    return result


def formatted(chats: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn: conv_id, position, in_order and segments.

    ``chats`` needs conv_id, turn, role and text.  ``position`` counts a chat's rows
    from 0 by turn; equal turns come by role and text, null ones first.  The chat's
    text is the segments' texts in this order; ``segments`` is an array of (text,
    in_loss).  ``in_order`` is false where the role may not follow the one before,
    and for roles that the template does not name.  Null texts count as empty, a null
    role as an empty name, and repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = chats.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    previous = F.coalesce(F.lag("role").over(order), F.lit(""))
    begin, name_end = template.other.before.split("%s")
    other_start = F.concat(F.lit(begin), template.escaped(F.col("role")), F.lit(name_end))
    before = by_role(template, lambda t: other_start if t is template.other else F.lit(t.before))
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("in_loss"))
    return turns.select(
        "conv_id", (F.row_number().over(order) - 1).cast("long").alias("position"),
        by_role(template, lambda t: previous.isin(*t.follows) if t.follows else F.lit(False)).alias("in_order"),
        F.array(segment(before, F.lit(False)),
                segment(template.escaped(F.col("text")), by_role(template, lambda t: F.lit(t.learned))),
                segment(by_role(template, lambda t: F.lit(t.after)), F.lit(False))).alias("segments"))


def read_back(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """conv_id, position, role, text, learned_text and n_chars, from the formatted text alone.

    The role follows from the mark that opens the turn.  ``learned_text`` is what the
    loss mask covers, and ``n_chars`` counts the characters of all segments.
    """
    whole = F.concat(*[F.col("segments")[n]["text"] for n in range(3)])
    role = text = F.lit(None).cast("string")
    begin, name_end = template.other.before.split("%s")
    for name, turn in template.turns.items():
        opens = F.col("whole").startswith(turn.before)
        inner = F.substring("whole", F.lit(len(turn.before) + 1),
                            F.length("whole") - len(turn.before) - len(turn.after))
        role, text = F.when(opens, F.lit(name)).otherwise(role), F.when(opens, inner).otherwise(text)
    named = F.substring_index(F.substring("whole", F.lit(len(begin) + 1), F.length("whole")), name_end, 1)
    rest = len(begin) + len(name_end)
    other_text = F.substring("whole", F.length(named) + rest + 1,
                             F.length("whole") - F.length(named) - rest - len(template.other.after))
    masked = F.concat_ws("", F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: s["text"]))
    return (turns.select("conv_id", "position", whole.alias("whole"), masked.alias("masked"))
            .select("conv_id", "position", template.unescaped(F.coalesce(role, named)).alias("role"),
                    template.unescaped(F.coalesce(text, other_text)).alias("text"),
                    template.unescaped(F.col("masked")).alias("learned_text"), F.length("whole").alias("n_chars")))
