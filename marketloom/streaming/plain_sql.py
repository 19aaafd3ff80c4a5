"""DuckDB reference SQL for the final output of the streaming jobs, used to compute expected results in tests."""

from marketloom.customers.plain_sql import UPDATED_SEGMENTS_CTE
from marketloom.ratings.plain_sql import current_ratings

STREAM_SEGMENT_ASSIGN = f"{UPDATED_SEGMENTS_CTE} SELECT * FROM updated_segments"

STREAM_PRODUCT_RATINGS = f"""
SELECT product_id, count(*) AS n_ratings, avg(rating) AS avg_rating, count(*) >= 50 AS is_eligible
FROM ({current_ratings("ratings")}) GROUP BY product_id
"""

STREAM_DAILY_RATING_TREND = """
SELECT make_timestamp(unix_time * 1000000)::DATE AS rating_day, count(*) AS n_ratings, avg(rating) AS avg_rating,
       avg((rating >= 3.5)::INT) AS liked_share
FROM (SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 1 AND 5 AND unix_time > 0 AND unix_time < 4102444800)
GROUP BY rating_day
"""
