"""Jobs that describe each company's sector mix."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, expr, lit

from scopecast.features.sectors import diversification, dominant_sectors, sector_mixes
from scopecast.features.spec import FINE_SECTOR_FAMILY
from scopecast.functions.aggregates import total
from scopecast.functions.sparse import dot
from scopecast.models.clusters import assign_clusters, fit_centres
from scopecast.models.moments import feature_moments
from scopecast.models.solvers import principal_components
from scopecast.operators.columns import stack
from scopecast.operators.encoding import encode_sparse
from scopecast.operators.joins import join_features
from scopecast.operators.small import create_small_df
from scopecast.schema import COMPANY_KEY, COMPANY_SET, ENTITY_ID
from scopecast.session import materialize
from scopecast.sources.inputs import Inputs
from scopecast.sources.storage import resolve_output_dir
from scopecast.sources.versions import save_rows

N_CLUSTERS = 8
N_COMPONENTS = 5


def sector_level2_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse matrix of revenue shares by level-2 sector, with the same columns for train and holdout.

    Only populated entries are returned, so the result scales with the sector rows, not the number of distinct sectors.
    """
    inputs = Inputs.from_folder(spark, data_dir)
    code_col = FINE_SECTOR_FAMILY.source
    shares = (
        inputs.sectors.filter(col(code_col).isNotNull())
        .groupBy(ENTITY_ID, code_col)
        .agg(total("revenue_pct").alias("share"))
    )
    return encode_sparse(
        inputs.companies.join(shares.hint("merge"), ENTITY_ID), code_col, inputs.sectors
    ).select(
        *COMPANY_KEY,
        expr(FINE_SECTOR_FAMILY.name_sql).alias("feature_name"),
        "feature_no",
        col("share").alias("revenue_share"),
    )


def dominant_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's largest sector by revenue share, independently at both classification levels."""
    return dominant_sectors(Inputs.from_folder(spark, data_dir).positive_shares)


def sector_diversification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each company's revenue is across sectors, by Herfindahl index and entropy."""
    return diversification(Inputs.from_folder(spark, data_dir).positive_shares)


def sector_mix_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = N_CLUSTERS,
) -> DataFrame:
    """Cluster companies into peer groups by level-1 sector mix, and save the centroids."""
    mixes, codes = sector_mixes(Inputs.from_folder(spark, data_dir).sectors, level=1)
    mixes = materialize(mixes)
    centroids = fit_centres(mixes, ENTITY_ID, "mix", len(codes), count)
    weights = [
        (cluster_id, codes[index], weight)
        for (cluster_id, index), weight in np.ndenumerate(centroids)
    ]
    schema = "cluster_id int, nace_level_1_code string, weight double"
    save_rows(
        spark,
        weights,
        schema,
        f"{resolve_output_dir(spark, output_dir)}/cluster_centres",
    )
    return assign_clusters(mixes, "mix", centroids).select(
        ENTITY_ID,
        array_size("mix").cast("bigint").alias("n_sectors"),
        "cluster_id",
        "squared_distance",
    )


def sector_mix_components(
    spark: SparkSession, data_dir: str, count: int = N_COMPONENTS
) -> DataFrame:
    """Reduce level-2 sector weights to a few principal components, fitted on train and applied to both sets."""
    inputs = Inputs.from_folder(spark, data_dir)
    mixes, codes = sector_mixes(inputs.sectors, level=2)
    company_mixes = materialize(
        join_features(inputs.companies.select(*COMPANY_KEY), mixes, ENTITY_ID, "inner")
    )
    moments = feature_moments(
        company_mixes.filter(col(COMPANY_SET) == "train"), [], {"mix": len(codes)}
    )
    axes, variance_ratios = (
        ((), ()) if moments is None else principal_components(moments, count)
    )
    components = {
        index
        + 1: {
            "score": dot("mix", axis) - float(axis @ moments.mean),
            "explained_share": lit(ratio),
        }
        for index, (axis, ratio) in enumerate(zip(axes, variance_ratios, strict=True))
    }
    if not components:
        schema = "company_set string, entity_id bigint, component_no int, score double, explained_share double"
        return create_small_df(spark, [], schema)
    return stack(company_mixes, COMPANY_KEY, "component_no", components)
