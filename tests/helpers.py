import datetime as dt

import duckdb

TABLES = ["scored_news", "news_messages", "articles", "labelled_headlines", "forum_comments", "lexicon", "watchlist"]


def norm_value(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def norm(rows):
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def same_rows(df, con, sql):
    got = norm([tuple(r) for r in df.collect()])
    exp = norm(con.execute(sql).fetchall())
    if got != exp:
        g, e = set(got), set(exp)
        raise AssertionError(
            f"{len(got)} vs {len(exp)} rows; only in Spark {list(g - e)[:3]}; only in SQL {list(e - g)[:3]}"
        )


def duck_for(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con
