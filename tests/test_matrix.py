from __future__ import annotations

from marketloom import settings
from marketloom.operators.recommend.matrix import RatingMatrix
from marketloom.runtime import measure
from tests.support import session_settings


def test_small_user_table_is_broadcastable_regardless_of_product_count(spark):
    columns = (
        "string(id % 3) AS user_id",
        "string(id) AS product_id",
        "4D AS rating",
        "false AS is_test",
    )
    with session_settings(spark, {settings.BROADCAST_BYTES.key: 1_000}):
        matrix = RatingMatrix.of(spark.range(200).selectExpr(*columns))
        assert matrix.users.fits_broadcast and not matrix.products.fits_broadcast
    assert (
        matrix.cells.rows == 200
        and matrix.products.bytes == measure(matrix.products.df).bytes
    )
