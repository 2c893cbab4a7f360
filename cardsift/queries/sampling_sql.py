"""DuckDB SQL equivalents of the exact sampling queries, using window functions and brute-force neighbour search."""

from cardsift.queries.inputs_sql import TRAINABLE, TRAINING_FEATURE_COLUMNS, own_scaler
from cardsift.schema import FEATURES

_USABLE = f"SELECT DISTINCT * FROM card_txns WHERE {TRAINABLE}"

SHUFFLE_RANKS = """
    SELECT row_idx, is_fraud,
           row_number() OVER (PARTITION BY is_fraud ORDER BY md5(trans_num || ':42'), row_idx) AS class_rank,
           count(*) OVER (PARTITION BY is_fraud) AS class_size
    FROM (SELECT DISTINCT * FROM card_txns) WHERE is_fraud IN (0, 1)"""

FOLDS = """
    SELECT line_no, is_fraud, (3 * (row_number() OVER (PARTITION BY is_fraud ORDER BY line_no) - 1)
                               // count(*) OVER (PARTITION BY is_fraud))::INTEGER AS fold
    FROM feature_rows WHERE split_name = 'train' AND is_fraud IN (0, 1)"""

USABLE_FEATURES = f"SELECT row_idx, is_fraud, {TRAINING_FEATURE_COLUMNS} FROM ({_USABLE}), ({own_scaler(_USABLE)})"

MINORITY_NEIGHBOURS = f"""
    WITH originals AS MATERIALIZED ({USABLE_FEATURES}), minority AS (
        SELECT row_idx, [{", ".join(FEATURES)}]::DOUBLE[] AS x FROM originals
        WHERE is_fraud = (SELECT (2 * sum(is_fraud) <= count(*))::INTEGER FROM originals)
    ), pairs AS (
        SELECT a.row_idx, b.row_idx AS neighbour_row_idx, list_distance(a.x, b.x) AS distance
        FROM minority a JOIN minority b ON a.row_idx != b.row_idx
    )
    SELECT row_idx, (row_number() OVER (PARTITION BY row_idx ORDER BY distance, neighbour_row_idx))::INTEGER
           AS neighbour_rank, neighbour_row_idx, distance
    FROM pairs QUALIFY neighbour_rank <= 5"""
