"""The raw export readers feed the same reports as the Parquet tables."""

import json

from storelens.operators import catalog, sales, tallies
from storelens.operators import reviews as review_ops
from storelens.sources import exports


def test_orders_products_customers(spark, tmp_path):
    # Made-up export files in the raw formats.
    orders = [
        {"pedido_id": 1, "cliente_id": 7, "producto_id": 101, "cantidad": 2, "precio_unitario": 10.0, "fecha": "2024-01-05"},
        {"pedido_id": 2, "cliente_id": 7, "producto_id": 102, "precio_unitario": 4.0, "fecha": "2024-01-09", "descuento": 0.5},
        {"pedido_id": 3, "cliente_id": 8, "producto_id": 101, "cantidad": 1, "precio_unitario": 0.25, "fecha": "2024-02-01",
         "descuento": 0.5, "comentarios": "¡rápido!"},
    ]
    (tmp_path / "orders.json").write_text(json.dumps(orders, indent=2, ensure_ascii=False))
    (tmp_path / "products.json").write_text(json.dumps(
        [{"producto_id": 101, "nombre": "Martillo", "categoria": "Hogar"}, {"producto_id": 102, "nombre": "Sierra", "categoria": "Hogar"}],
        indent=2))
    (tmp_path / "customers.csv").write_text("cliente_id,nombre,edad,provincia\n7,Ana,30,león\n8,Luis,41,Soria\n")
    o = exports.read_orders_export(spark, str(tmp_path / "orders.json"))
    p = exports.read_products_export(spark, str(tmp_path / "products.json"))
    c = exports.read_customers_export(spark, str(tmp_path / "customers.csv"))
    totals = {r.order_id: r.total_price for r in sales.order_totals(o).collect()}
    assert totals == {1: 20.0, 2: None, 3: 0.12}
    assert {(r.category, r.times_ordered) for r in sales.orders_per_category(o, p).collect()} == {("Hogar", 3)}
    assert {(r.province, r.n_customers) for r in sales.buyers_by_province(o, c, per_customer=False).collect()} == {
        ("LEÓN", 1), ("SORIA", 1)}


def test_apps_reviews_tallies(spark, tmp_path):
    # Made-up listing, review and tally exports.
    (tmp_path / "apps.csv").write_text(
        "App,Rating,Type,Installs,Price,Android Ver\n"
        "Alpha,4.7,Free,50000000,0,Varies with device\n"
        "Beta,,Paid,\"10,000+\",$2.99,4.1 and up\n")
    (tmp_path / "reviews.csv").write_text(
        "App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity\n"
        "Alpha,Great app,Positive,0.8,0.75\nAlpha,,,,\n")
    (tmp_path / "tallies.csv").write_text("State,Color,Count\nCA,Red,3\nCA,Red,4\nTX,Blue,2\n")
    apps = catalog.clean_catalog(exports.read_apps_export(spark, str(tmp_path / "apps.csv")))
    tiers = {r.app: (r.rating, r.download_tier, r.varies_with_device) for r in apps.collect()}
    assert tiers == {"Alpha": (4.7, "Very high", True), "Beta": (0.0, "Very high", False)}
    reviews = exports.read_reviews_export(spark, str(tmp_path / "reviews.csv"))
    summary = review_ops.app_sentiment_summary(reviews).collect()
    assert [(r.n_reviews, r.n_positive) for r in summary] == [(2, 1)]
    typed = exports.read_tallies_export(spark, str(tmp_path / "tallies.csv"))
    text = exports.read_tallies_export(spark, str(tmp_path / "tallies.csv"), infer=False)
    assert {(r.state, r.total) for r in tallies.tally_totals(typed).collect()} == {("CA", 7), ("TX", 2)}
    assert {(r.state, r.total) for r in tallies.tally_totals(text).collect()} == {("CA", 7.0), ("TX", 2.0)}
