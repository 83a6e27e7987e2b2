"""Profile delivered test splits, check their overlap and coverage, and derive their base sets.

File contents are never joined to each other. A single aggregation counts each distinct row, or ID pair, across
all files in a folder.
"""

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring_index,
    when,
)

from reelcast.functions.columns import floor_div, named_struct, switch, explode_structs
from reelcast.functions.ratings import engagement
from reelcast.operators.deliveries import (
    FILE_KEY,
    FOLDER_KEY,
    parse_valid_rows,
    filter_to_folders,
)
from reelcast.operators.joins import lookup_join, materialize_for_size_estimate
from reelcast.sources.delimited import filter_by_file_name
from reelcast.sources.layouts import (
    FOLD_SPLITS,
    RATING_FILE,
    RATING_LAYOUT,
    SPLITS,
    TEST_FILES,
    USER_SPLITS,
)

LINES_PER_BLOCK = 10_000

_LINE_KEY = [*FOLDER_KEY, *RATING_LAYOUT.fields]


def _splits_to_bitmask(splits: Iterable[str]) -> int:
    """Encode a set of splits as a bitmask with one bit per split."""
    return sum(1 << SPLITS.index(split) for split in splits)


def _split_bitmask_agg() -> Column:
    """Return an aggregate expression for the bitmask of splits whose test files appear in the group."""
    bit_by_file = {
        file_name: _splits_to_bitmask([split])
        for split, file_name in TEST_FILES.items()
    }
    return bit_or(switch(col("file_name"), bit_by_file)).alias("splits")


def _has_all_splits(mask: Column | int) -> Column:
    return col("splits").bitwiseAND(mask) == mask


def _split_name() -> Column:
    return substring_index("file_name", ".", 1).alias("split_name")


def _is_rating_file() -> Column:
    return col("file_name") == RATING_FILE


def _find_test_file_folders(files: DataFrame) -> DataFrame:
    """Return the folders that contain a test file, with their ``splits`` bitmask and a ``has_ratings`` flag."""
    by_folder = filter_by_file_name(files, RATING_FILE, *TEST_FILES.values()).groupBy(
        FOLDER_KEY
    )
    return by_folder.agg(
        _split_bitmask_agg(), bool_or(_is_rating_file()).alias("has_ratings")
    ).filter("splits > 0")


def _summarise_users_and_blocks(rows: DataFrame) -> DataFrame:
    """Aggregate each file by user and by ``block`` of consecutive lines in a single pass.

    For each block, ``ends`` holds the min and max (user, movie) pair, and ``n_falls`` counts the rows whose pair
    is less than the previous row's.
    """
    pair = struct("user_id", "movie_id")
    return (
        rows.withColumn("block", floor_div(col("line_no"), LINES_PER_BLOCK))
        .withColumn("pair", pair)
        .withColumn(
            "falls",
            pair
            < lag(pair).over(Window.partitionBy(*FILE_KEY, "block").orderBy("line_no")),
        )
        .groupingSets(
            [[*FILE_KEY, "user_id"], [*FILE_KEY, "block"]],
            *FILE_KEY,
            "user_id",
            "block",
        )
        .agg(
            count("*").alias("n_rows"),
            F.sum(engagement()).alias("n_engaged"),
            count_if("falls").alias("n_falls"),
            array(F.min("pair"), F.max("pair")).alias("ends"),
        )
    )


def split_file_inventory(files: DataFrame) -> DataFrame:
    """Return row counts, per-user statistics and an ``is_sorted`` flag for each delivered test file.

    A file is sorted if every block is sorted and the block boundaries are in order, so no task needs a whole file.
    """
    is_block = isnotnull("block")
    rows_per_user = when(isnotnull("user_id"), col("n_rows"))
    block_bounds = flatten(
        sort_array(collect_list(when(is_block, struct("block", "ends"))))["ends"]
    )
    by_file = _summarise_users_and_blocks(
        parse_valid_rows(files, *TEST_FILES.values())
    ).groupBy(FILE_KEY)
    file_stats_df = by_file.agg(
        F.sum(when(is_block, col("n_rows"))).alias("n_rows"),
        F.sum(when(is_block, col("n_engaged"))).alias("n_engaged"),
        count("user_id").alias("n_users"),
        F.min(rows_per_user).alias("min_per_user"),
        F.max(rows_per_user).alias("max_per_user"),
        ((F.sum("n_falls") == 0) & (block_bounds == sort_array(block_bounds))).alias(
            "is_sorted"
        ),
    )
    return (
        filter_by_file_name(files, *TEST_FILES.values())
        .join(file_stats_df, FILE_KEY, "left")
        .select(*FOLDER_KEY, _split_name(), *file_stats_df.drop(*FILE_KEY).columns)
        .fillna({"n_rows": 0, "n_engaged": 0, "n_users": 0, "is_sorted": True})
    )


def find_split_overlaps(files: DataFrame) -> DataFrame:
    """Count the (user, movie) pairs shared by any two test files in a folder that should be disjoint."""
    join_keys = [*FOLDER_KEY, "split_a", "split_b"]
    split_pairs = explode_structs(
        named_struct(
            split_a=split_a,
            split_b=split_b,
            both=_splits_to_bitmask([split_a, split_b]),
        )
        for split_group in (FOLD_SPLITS, USER_SPLITS)
        for split_a, split_b in combinations(split_group, 2)
    )

    def explode_split_pairs(rows: DataFrame) -> DataFrame:
        return (
            rows.select("*", split_pairs)
            .filter(_has_all_splits(col("both")))
            .select(join_keys)
        )

    id_pairs_df = (
        parse_valid_rows(files, *TEST_FILES.values())
        .groupBy(*FOLDER_KEY, "user_id", "movie_id")
        .agg(_split_bitmask_agg())
    )
    overlapping_df = id_pairs_df.filter(bit_count("splits") > 1).dropna()
    counts_df = (
        explode_split_pairs(overlapping_df)
        .groupBy(join_keys)
        .agg(count("*").alias("n_shared"))
    )
    report_df = (
        explode_split_pairs(_find_test_file_folders(files))
        .join(counts_df, join_keys, "left")
        .fillna({"n_shared": 0})
    )
    return report_df.withColumn("is_disjoint", col("n_shared") == 0)


def audit_fold_coverage(files: DataFrame) -> DataFrame:
    """Count missing and extra rows, including duplicates, in each folder's five fold files against its rating file."""
    n_fold_files = bit_count(
        col("splits").bitwiseAND(_splits_to_bitmask(FOLD_SPLITS))
    ).alias("n_fold_files")
    folders = _find_test_file_folders(files).filter(
        col("has_ratings") & (n_fold_files > 0)
    )
    rows = parse_valid_rows(
        filter_to_folders(files, folders),
        RATING_FILE,
        *(TEST_FILES[split] for split in FOLD_SPLITS),
    )
    counts_df = rows.groupBy(_LINE_KEY).agg(
        count_if(_is_rating_file()).alias("in_data"),
        count_if(~_is_rating_file()).alias("in_folds"),
    )
    count_diff = col("in_data") - col("in_folds")
    totals_df = counts_df.groupBy(FOLDER_KEY).agg(
        F.sum("in_data").alias("n_data"),
        F.sum("in_folds").alias("n_fold_rows"),
        F.sum(greatest(count_diff, lit(0))).alias("n_missing"),
        F.sum(greatest(-count_diff, lit(0))).alias("n_extra"),
    )
    return (
        folders.select(*FOLDER_KEY, n_fold_files)
        .join(totals_df, FOLDER_KEY, "left")
        .fillna({"n_data": 0, "n_fold_rows": 0, "n_missing": 0, "n_extra": 0})
        .withColumn("is_exact", col("n_missing") + col("n_extra") == 0)
    )


def find_derivable_base_sets(files: DataFrame) -> DataFrame:
    """Return ``delivery_id``, ``folder`` and ``split_name`` for each test file with a rating file in its folder."""
    derivable_df = filter_by_file_name(files, *TEST_FILES.values()).join(
        filter_by_file_name(files, RATING_FILE), FOLDER_KEY, "semi"
    )
    return derivable_df.select(*FOLDER_KEY, _split_name())


def base_sets(files: DataFrame) -> DataFrame:
    """Derive each test file's base set: the rating file in the same folder minus the test rows (``EXCEPT ALL``).

    To avoid skew, heavily duplicated rows are expanded in blocks that are repartitioned across tasks.
    """
    folders = materialize_for_size_estimate(
        _find_test_file_folders(files).filter("has_ratings").drop("has_ratings")
    )
    rows = parse_valid_rows(
        lookup_join(files, folders, FOLDER_KEY), RATING_FILE, *TEST_FILES.values()
    )
    test_counts = (
        count_if(col("file_name") == file_name).alias(split)
        for split, file_name in TEST_FILES.items()
    )
    base_counts = (
        named_struct(
            split_name=split,
            copies=when(
                _has_all_splits(_splits_to_bitmask([split])),
                col("in_data") - col(split),
            ),
        )
        for split in SPLITS
    )
    one, block_size = lit(1), lit(LINES_PER_BLOCK)
    blocks_df = (
        rows.groupBy(*_LINE_KEY, "splits")
        .agg(count_if(_is_rating_file()).alias("in_data"), *test_counts)
        .select(*_LINE_KEY, explode_structs(base_counts))
        .filter("copies > 0")
        .withColumn("remaining", explode(sequence("copies", one, -block_size)))
    )
    is_hot_key = col("copies") > block_size
    n_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        blocks_df.filter(~is_hot_key)
        .union(
            blocks_df.filter(is_hot_key).repartition(
                n_partitions, "split_name", "remaining"
            )
        )
        .withColumn("copy_no", explode(sequence(one, least("remaining", block_size))))
        .select(*FOLDER_KEY, "split_name", *RATING_LAYOUT.fields)
    )
