"""Landing folders of CSV files, read with declared schemas (made-up rows)."""

from __future__ import annotations

import tempfile
from pathlib import Path

from ledgerline.plans import commerce
from ledgerline.sources.landing import LandingFolders


def _write(folder: Path, name: str, text: str) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8")


def test_csv_landings_keep_text_and_quoted_newlines(spark):
    root = Path(tempfile.mkdtemp(prefix="ledgerline-csv-"))
    _write(root / "batch_1", "customers_dataset.csv",
           "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
           "c1,u1,01037,sao paulo,SP\n")
    # A made-up review whose message holds a newline and a doubled quote.
    _write(root / "live", "order_reviews_dataset.csv",
           "review_id,order_id,review_score,review_comment_title,review_comment_message,"
           "review_creation_date,review_answer_timestamp\n"
           'r1,o1,4,,"line one\nsaid ""ok""",2018-01-01 00:00:00,2018-01-02 10:00:00\n')
    source = LandingFolders(spark, str(root))
    customers = source.rows(commerce.spec("customers"), "batch_1").collect()
    assert customers[0]["customer_zip_code_prefix"] == "01037"
    reviews = source.rows(commerce.spec("order_reviews"), "live").collect()
    assert len(reviews) == 1
    r = reviews[0]
    assert r["review_comment_message"] == 'line one\nsaid "ok"'
    assert r["landing_batch"] == "live" and r["landed_at"] is not None
