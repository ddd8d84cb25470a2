"""Connected components of nodes that share keys, as iterated DataFrame joins.

The input is a membership table ``(node, key)``: two nodes are linked when
they share a key, and components are the transitive closure of that relation.
Pairs within a key are never built; a key with a million members costs a
million rows, not a trillion.

Each round takes, for every key, the smallest label among its members
(a partial aggregate, so a hot key is pre-aggregated before the shuffle).  It
is offered to the members and also to the nodes that name their present
labels, so whole trees of labels join at once; then every node takes over its
label's own label.  Long chains therefore shrink by a factor each round
instead of by one link.  Labels only decrease, so the loop ends once a round
changes nothing; every round is checkpointed to the shared folder to keep the
lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def connected_components(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``(node, component)`` for every node of ``memberships``; ``component``
    is the smallest node id of the component.  Node ids must be comparable and
    non-NULL; NULL keys link nothing."""
    edges = reliable_checkpoint(
        memberships.filter(F.col(key).isNotNull())
        .select(F.col(node).alias("n"), F.col(key).alias("k"))
        .dropDuplicates(["n", "k"])
    )
    labels = reliable_checkpoint(edges.groupBy("n").agg(F.min("n").alias("label")))
    while True:
        key_label = edges.join(labels, "n").groupBy("k").agg(F.min("label").alias("kl"))
        proposed = edges.join(key_label, "k").groupBy("n").agg(F.min("kl").alias("pl")).join(labels, "n")
        own = F.struct("n", "pl", F.col("label").alias("before"))
        parent = F.struct(F.col("label").alias("n"), "pl", F.lit(None).alias("before"))
        offers = proposed.select(F.inline(F.array(own, parent)))
        hooked = offers.groupBy("n").agg(F.min("pl").alias("parent"), F.min("before").alias("before"))
        above = hooked.select(F.col("n").alias("parent"), F.col("parent").alias("label"))
        nxt = reliable_checkpoint(
            hooked.join(above, "parent").select("n", "label", (F.col("label") < F.col("before")).alias("changed"))
        )
        changed = nxt.filter("changed").limit(1).count()
        labels = nxt.select("n", "label")
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
