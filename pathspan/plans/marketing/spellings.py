"""Fuzzy matching of campaign names, to merge credit that is split across spelling variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathspan.operators.graph import connected_components, link_by_shared_keys
from pathspan.operators.groups import with_group_totals
from pathspan.plans.attribution.credit import get_attributable_paths
from pathspan.plans.marketing.channels import (
    attributed_conversions,
    aggregate_position_totals,
    attributed_revenue,
)
from pathspan.workspace import checkpoint

# Shorter names that differ by one character are more likely distinct campaigns than typos.
MIN_TYPO_LENGTH = 8


def normalize_campaign(campaign: Column | str) -> Column:
    """Strip everything except ASCII letters and digits from a campaign name and lowercase it."""
    return F.lower(F.regexp_replace(campaign, "[^A-Za-z0-9]", ""))


def group_spelling_variants(paths: DataFrame) -> DataFrame:
    """Return each campaign with its usage count and its group's most common spelling and size.

    Campaigns are linked if their normalized names are equal, or have at least ``MIN_TYPO_LENGTH``
    characters and an edit distance of 1.
    """
    nodes = paths.select(F.explode("campaign_path").alias("campaign")).dropna()
    usage_counts = nodes.groupBy("campaign").agg(F.count("*").alias("uses"))
    campaigns = checkpoint(
        usage_counts.withColumn("form", normalize_campaign("campaign"))
    )
    normalized_names = (
        campaigns.filter(F.length("form") >= MIN_TYPO_LENGTH).select("form").distinct()
    )
    components = connected_components(
        link_by_shared_keys(_build_edit_join_keys(normalized_names))
    )
    # Fall back to the raw name if it has no letters or digits. It cannot match a normalized name.
    node_id = _hash_text(F.coalesce(F.nullif("form", F.lit("")), "campaign"))
    with_components = campaigns.withColumn("node", node_id).join(
        components, "node", "left"
    )
    return with_group_totals(
        with_components.withColumn("group", F.coalesce("root", "node")),
        ["group"],
        usual_spelling=F.min_by("campaign", F.struct(-F.col("uses"), "campaign")),
        group_size=F.count("*"),
    ).select("campaign", "uses", "usual_spelling", "group_size")


def merge_campaign_credit(paths: DataFrame) -> DataFrame:
    """Aggregate campaign credit by canonical spelling and report the conversions from variants."""
    by_campaign = aggregate_position_totals(
        get_attributable_paths(paths), ["campaign"]
    ).groupBy("campaign")
    credit = by_campaign.agg(
        attributed_conversions().alias("conversions"),
        attributed_revenue().alias("revenue"),
    )
    is_variant = F.col("campaign") != F.col("usual_spelling")
    by_canonical_name = credit.join(group_spelling_variants(paths), "campaign").groupBy(
        "usual_spelling"
    )
    return by_canonical_name.agg(
        F.count("*").alias("spellings"),
        F.sum("conversions").alias("conversions"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(is_variant, F.col("conversions")).otherwise(0)).alias(
            "variant_conversions"
        ),
    )


def _build_edit_join_keys(normalized_names: DataFrame) -> DataFrame:
    """Build join keys that two distinct names share if and only if their edit distance is 1.

    Each key is a hash of the name with one wildcard substituted or inserted.
    """
    positions = F.sequence(F.lit(1), F.length("form") + 1)
    edits = normalized_names.withColumn("place", F.explode(positions)).withColumn(
        "cut", F.explode(F.lit([0, 1]))
    )
    pattern = F.overlay("form", F.lit("*"), "place", "cut")
    return edits.select(
        _hash_text("form").alias("node"), _hash_text(pattern).alias("key")
    )


def _hash_text(text: Column | str) -> Column:
    """Hash text to a fixed width to avoid shuffling a long name once per character."""
    return F.unhex(F.sha2(text, 256))
