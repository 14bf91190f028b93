"""Column expressions for conversion paths, represented as arrays of touches.

A touch is one position in a path. Its source, medium and campaign identify its channel.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CHANNEL = ("source", "medium", "campaign")
NODE_LISTS = ("source_path", "medium_path", "campaign_path")

# Values that conversion reports use for direct traffic, a missing transaction id, and the
# separators between path nodes and between channel fields.
DIRECT_CHANNEL = ("(direct)", "(none)", "(unavailable)")
UNSET_TRANSACTION = "(not set)"
NODE_SEPARATOR = " > "
FIELD_SEPARATOR = "/"


def node_count(nodes: Column | str) -> Column:
    """Return the size of a node array, or 0 if it is null."""
    return F.coalesce(F.array_size(nodes), F.lit(0))


def touch_count(
    sources: Column | str, mediums: Column | str, campaigns: Column | str
) -> Column:
    """Return the number of touches, which is the size of the shortest node array."""
    return F.least(node_count(sources), node_count(mediums), node_count(campaigns))


def zip_touches(
    sources: Column | str, mediums: Column | str, campaigns: Column | str
) -> Column:
    """Zip three node arrays into touches, truncating to the shortest. Null nodes become ``''``."""

    def build_touch(source: Column, index: Column) -> Column:
        nodes = (source, F.get(mediums, index), F.get(campaigns, index))
        return F.struct(
            *[F.coalesce(n, F.lit("")).alias(f) for n, f in zip(nodes, CHANNEL)]
        )

    truncated = F.slice(
        F.coalesce(sources, F.array()), 1, touch_count(sources, mediums, campaigns)
    )
    return F.transform(truncated, build_touch)


def is_direct(touch: Column) -> Column:
    """Return whether all three fields of a touch exactly match the direct channel."""
    source, medium, campaign = (
        touch[f] == value for f, value in zip(CHANNEL, DIRECT_CHANNEL)
    )
    return source & medium & campaign


def is_all_direct(touches: Column | str) -> Column:
    """Return whether every touch in a path is direct."""
    return F.forall(touches, is_direct)


def drop_direct_touches(touches: Column) -> Column:
    """Remove the direct touches, unless that would empty the path."""
    return F.when(is_all_direct(touches), touches).otherwise(
        F.filter(touches, lambda touch: ~is_direct(touch))
    )


def join_nodes(nodes: Column | str) -> Column:
    """Join nodes into a string delimited by `` > ``. Null nodes are treated as ``''``."""
    return F.array_join(nodes, NODE_SEPARATOR, "")


def path_to_string(nodes: Column | str) -> Column:
    """Serialise nodes for storage, trimming trailing spaces and ``>``. Never returns null."""
    return F.coalesce(F.rtrim(join_nodes(nodes), F.lit(NODE_SEPARATOR)), F.lit(""))


def path_from_string(path: Column | str) -> Column:
    """Split a path string into nodes. An empty string yields one empty node."""
    return F.split(path, NODE_SEPARATOR)


def channel_key(touch: Column) -> Column:
    """Format a touch as ``source/medium/campaign``."""
    return F.concat_ws(FIELD_SEPARATOR, *[touch[field] for field in CHANNEL])


def split_channel_key(key: Column) -> Column:
    """Split a key into a touch on its first two slashes. Extra slashes stay in the campaign."""
    fields = F.split(key, FIELD_SEPARATOR, len(CHANNEL))
    return F.struct(
        *[F.get(fields, index).alias(name) for index, name in enumerate(CHANNEL)]
    )


def collapse_runs(nodes: Column) -> Column:
    """Remove consecutive duplicate nodes."""
    return F.filter(
        nodes, lambda node, index: ~node.eqNullSafe(F.get(nodes, index - 1))
    )
