"""The feature table: one row per spine user, put together from a list of blocks.

Columns: USRID, FLAG, ``profile`` (the user's profile attributes, 0 where
missing), the seven activity columns, ``avg_vec`` (pooled token embeddings)
and ``pca`` (the leading components of the token count matrix). Array
elements are individual features named V1..Vn, avg_vec_0.., pca_0..; each
feature's kind (continuous or discrete) is kept in the column metadata.
``BLOCKS`` is the standard list; callers may pass another one.

``FeatureInputs`` holds the shared intermediate tables of one build so that
blocks reuse them instead of re-reading the log.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.operators import activity, embedding, reduction, tokens
from clickscore.sources import labels as spine_source
from clickscore.sources import log as log_source
from clickscore.sources import profiles as profile_source
from clickscore.sources import store as stores
from clickscore.sources.tables import LABEL_TABLE, LOG_TABLES, PROFILE_TABLES, SAMPLE_TABLE, TableSet
from clickscore.plans import counts_store, parsed_log
from clickscore.plans.blocks import Block, Kinds, assemble
from clickscore.session import ensure_checkpoint_dir, materialize, work_path

KEY = "USRID"


@dataclass(frozen=True)
class FeatureParams:
    """Parameters that shape the feature table (part of the store fingerprint)."""

    components: int = reduction.COMPONENTS
    vector_size: int = embedding.VECTOR_SIZE
    vector_rounds: int = 100
    vector_seed: int = 1
    separator: str = "-"

    def as_dict(self) -> dict:
        return dict(self.__dict__)


@dataclass(frozen=True)
class Side:
    """The tables that a feature build reads: both sides of the inputs, or one."""

    profiles: tuple[str, ...] = PROFILE_TABLES
    logs: tuple[str, ...] = LOG_TABLES
    spine: tuple[str, ...] = spine_source.SPINE_TABLES


TRAINING = Side(PROFILE_TABLES[:1], LOG_TABLES[:1], (LABEL_TABLE,))
TO_SCORE = Side(PROFILE_TABLES[1:], LOG_TABLES[1:], (SAMPLE_TABLE,))


@dataclass(frozen=True)
class FittedFeatures:
    """What features learn from the users they are fitted on: token vectors, vocabulary and components."""

    vectors: DataFrame
    vocabulary: DataFrame
    components: reduction.PcaFit


@dataclass
class FeatureInputs:
    """Shared intermediates of one feature build over a TableSet.

    With ``store_log`` the log is parsed and stored once, quarantined rows included,
    and every step reads it from there. With ``fitted`` nothing is learnt from these
    inputs: tokens unknown to it have a zero vector and count in no column.
    """

    spark: SparkSession
    tables: TableSet
    params: FeatureParams = field(default_factory=FeatureParams)
    store_log: bool = False
    side: Side = field(default_factory=Side)
    fitted: FittedFeatures | None = None

    @cached_property
    def spine(self) -> DataFrame:
        return spine_source.load_labels(self.spark, self.tables, self.side.spine)

    @cached_property
    def events(self) -> DataFrame:
        if self.store_log:
            return parsed_log.stored_events(self.spark, self.tables, self.side.logs)
        return log_source.load_log(self.spark, self.tables, self.side.logs)

    @cached_property
    def profiles(self) -> DataFrame:
        return profile_source.load_profiles(self.spark, self.tables, self.side.profiles)

    @cached_property
    def attributes(self) -> list[str]:
        return profile_source.attribute_columns(self.profiles)

    @cached_property
    def counts(self) -> DataFrame:
        """Token counts from the count store (built once per log content and separator).

        Vocabulary, fits, projection and pooling all read them, so they come from
        a stored Parquet table instead of re-parsing the log for every pass.
        """
        return counts_store.cached_token_counts(self.spark, self.tables, self.params.separator, events=self.events, names=self.side.logs)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return self.fitted.vocabulary if self.fitted else materialize(tokens.vocabulary(self.counts))

    @cached_property
    def names(self) -> list[str]:
        return tokens.vocabulary_names(self.vocabulary)

    @cached_property
    def active(self) -> DataFrame:
        """Users with at least one valid log row (one row per user), computed once.

        The token counts name nearly all of them; the log is read only for rows without a label.
        """
        unlabelled = self.events.where(F.col("EVT_LBL").isNull()).select(KEY)
        return materialize(self.counts.select(KEY).unionByName(unlabelled).distinct())

    @cached_property
    def count_rows(self) -> DataFrame:
        """USRID, _active, idx and val for every spine user, computed once for the fit of components and their projection.

        ``_active`` users have valid log rows; idx and val are their counts by vocabulary
        position, empty without tokens. Both are null for other users.
        """
        users = self.spine.select(KEY).join(self.active.withColumn("_active", F.lit(True)), KEY, "left")
        active = F.coalesce("_active", F.lit(False)).alias("_active")
        counted = [F.when(F.col("_active"), F.coalesce(c, F.array().cast(kind))).alias(c) for c, kind in (("idx", "array<int>"), ("val", "array<double>"))]
        return materialize(users.join(tokens.sparse_rows(self.counts, self.vocabulary), KEY, "left").select(KEY, active, *counted))

    @cached_property
    def user_activity(self) -> DataFrame:
        """The activity columns of every spine user, computed once for the blocks that share them."""
        return materialize(activity.user_activity(self.events, self.spine))

    def input_paths(self) -> list[str]:
        return [self.tables.path(n) for n in (*self.side.profiles, *self.side.logs, *self.side.spine)]


def profile_block(inputs: FeatureInputs) -> DataFrame:
    """USRID and V1..Vn for every spine user; nulls and missing profiles become 0, NaN stays."""
    unique = profile_source.unique_profiles(inputs.profiles)
    values = [F.coalesce(F.col(a), F.lit(0.0)).alias(a) for a in inputs.attributes]
    return inputs.spine.select(KEY).join(unique, KEY, "left").select(KEY, *values)


def spine_activity(inputs: FeatureInputs) -> DataFrame:
    """USRID, FLAG, profile attributes and activity columns (the exact part of the table)."""
    prof = profile_block(inputs)
    act = activity.user_activity(inputs.events, inputs.spine)
    return inputs.spine.join(prof, KEY).join(act, KEY).select(KEY, "FLAG", *inputs.attributes, *activity.ACTIVITY_COLUMNS)


def spine_matrix(inputs: FeatureInputs) -> DataFrame:
    """USRID plus one count column per vocabulary name; -1 throughout for inactive users."""
    return tokens.token_matrix(inputs.counts, inputs.vocabulary, inputs.spine, inputs.active, inputs.names)


def fit_components(inputs: FeatureInputs, fit_users: DataFrame | None = None) -> reduction.PcaFit:
    """Fit centring and components on the spine (or on ``fit_users`` only)."""
    users = inputs.count_rows
    if fit_users is not None:
        users = users.join(fit_users.select(KEY), KEY, "left_semi")
    return reduction.fit_pca(users.where("_active"), users.where("not _active").count(), inputs.names, inputs.params.components)


def fit_components_randomized(inputs: FeatureInputs, seed: int = 0) -> reduction.PcaFit:
    """Approximate components of the spine matrix by the randomized range finder."""
    users = inputs.count_rows
    return reduction.randomized_pca(users.where("_active"), users.where("not _active").count(), inputs.names, inputs.params.components, seed=seed)


def component_block(inputs: FeatureInputs, fit: reduction.PcaFit | None = None) -> DataFrame:
    """USRID and ``pca`` (array of components) for every spine user."""
    fit = fit or (inputs.fitted.components if inputs.fitted else fit_components(inputs))
    return reduction.project_users(fit, inputs.count_rows)


def token_vectors(inputs: FeatureInputs) -> DataFrame:
    p = inputs.params
    return embedding.fit_token_vectors(inputs.events, p.vector_size, p.vector_rounds, p.vector_seed, p.separator)


def embedding_block(inputs: FeatureInputs, vectors: DataFrame | None = None) -> DataFrame:
    """USRID and avg_vec_0.. for every spine user."""
    if vectors is None:
        vectors = inputs.fitted.vectors if inputs.fitted else token_vectors(inputs)
    return embedding.pooled_vectors(inputs.counts, vectors, inputs.spine, inputs.params.vector_size)


def _profile_array(inputs: FeatureInputs) -> DataFrame:
    return profile_block(inputs).select(KEY, F.array(*inputs.attributes).alias("profile"))


def _profile_kinds(inputs: FeatureInputs) -> Kinds:
    return {"profile": list(zip(inputs.attributes, profile_source.attribute_kinds(inputs.attributes), strict=True))}


def _embedding_array(inputs: FeatureInputs) -> DataFrame:
    names = [f"avg_vec_{i}" for i in range(inputs.params.vector_size)]
    return embedding_block(inputs).select(KEY, F.array(*names).alias("avg_vec"))


def _activity(inputs: FeatureInputs) -> DataFrame:
    return inputs.user_activity


#: The standard blocks in table order.
BLOCKS = (
    Block("profile", _profile_array, _profile_kinds),
    Block("distinct_labels", _activity, {"EVT_LBL_set_len": "continuous"}),
    Block("gaps", _activity, {name: "continuous" for name in activity.GAP_COLUMNS}),
    Block("first_touch", _activity, {"TCH_TYP": "discrete"}),
    Block("clicks", _activity, {"user_click_times": "continuous"}),
    Block("embedding", _embedding_array, lambda inputs: {"avg_vec": [(f"avg_vec_{i}", "continuous") for i in range(inputs.params.vector_size)]}),
    Block("components", component_block, lambda inputs: {"pca": [(f"pca_{i}", "continuous") for i in range(inputs.params.components)]}),
)
#: Log rows per user, null labels included: equal to the clicks, so not among the standard blocks.
LABEL_COUNT = Block("label_count", lambda inputs: activity.event_label_count(inputs.events, inputs.spine), {"EVT_LBL_len": "continuous"})


def feature_names(inputs: FeatureInputs, blocks: tuple[Block, ...] = BLOCKS) -> list[tuple[str, str]]:
    """(name, kind) of every feature, in table order."""
    return [pair for block in blocks for named in block.features(inputs).values() for pair in named]


def feature_store(
    spark: SparkSession,
    tables: TableSet,
    params: FeatureParams | None = None,
    rebuild: bool = False,
    blocks: tuple[Block, ...] = BLOCKS,
) -> DataFrame:
    """The stored feature table when complete and current, otherwise built, stored and read back."""
    params = params or FeatureParams()
    ensure_checkpoint_dir(spark)
    inputs = FeatureInputs(spark, tables, params, store_log=True)
    parts = [(block.name, block.features(inputs)) for block in blocks]
    key = stores.fingerprint(spark, inputs.input_paths(), {"table": "features", "blocks": parts, **params.as_dict()})
    return stores.reuse_or_build(spark, work_path(spark, "feature-store"), key, lambda: assemble(blocks, inputs), rebuild)
