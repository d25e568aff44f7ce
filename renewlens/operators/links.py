"""Links of exported terms without a member id to the member they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATED = ["joined_date", "curr_expiration_date", "curr_member_category"]
"""What the export repeats on every row of a member."""


def propose_members(clean: DataFrame) -> DataFrame:
    """For each row without an id, the only member whose rows say the same in ``REPEATED``.

    ``candidates`` counts the members that do; with none or several, no link is proposed. Rows
    that lack one of the three values have no candidates. Known rows are reduced to distinct
    members per combination first, so an account with very many rows counts once.
    """
    known = clean.dropna(subset=["member_id", *REPEATED]).select("member_id", *REPEATED).distinct()
    members = known.groupBy(*REPEATED).agg(F.count("*").alias("candidates"), F.min("member_id").alias("only"))
    asked = clean.filter(F.col("member_id").isNull()).select("export_row", *REPEATED)
    found = asked.join(members, REPEATED, "left")
    return found.select(
        "export_row",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("only")).alias("linked_member_id"),
    )


def link_accuracy(links: DataFrame, known: DataFrame) -> DataFrame:
    """How the links do on rows whose id is ``known`` (``export_row``, ``member_id``).

    One row: such rows, the share of them that got a link, and the share of those links that
    name the right member.
    """
    judged = links.join(known.select("export_row", "member_id"), "export_row").filter(F.col("member_id").isNotNull())
    linked = F.col("linked_member_id").isNotNull()
    return judged.agg(
        F.count("*").alias("known_rows"),
        F.avg(linked.cast("double")).alias("linked_share"),
        F.avg(F.when(linked, (F.col("linked_member_id") == F.col("member_id")).cast("double"))).alias("right_share"),
    )
