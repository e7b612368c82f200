"""What storefronts sell, on rows made up for the tests."""
from loomwork.plans import admin_jobs
from loomwork.sources.generations import read_current
from tests.compare import data_dir


def test_each_store_has_a_folder(spark, tmp_path):
    sold = admin_jobs.storefront_assortment(spark, data_dir("odd"), str(tmp_path))
    stored = read_current(spark, str(tmp_path), "storefront_assortment")
    store = sold.first()["fdm4_store"]
    folders = [p.name for p in tmp_path.glob("storefront_assortment/*/*") if p.is_dir()]
    assert f"fdm4_store={store}" in folders and len(folders) == sold.select("fdm4_store").distinct().count()
    assert stored.count() == sold.count() > 0
