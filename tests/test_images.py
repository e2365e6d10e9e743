"""The file register and the images of contents and accounts."""

from pyspark.sql import functions as F

from creatorlens import jobs
from creatorlens.plans import images
from creatorlens.sinks.versions import VersionedTable
from creatorlens.sources.tables import Tables
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir, duck


def test_images_get_one_id_each(spark, tmp_path):
    folder, root = data_dir("odd"), str(tmp_path)
    found = jobs.image_register(spark, folder, root)
    assert_same(found.drop("file_id"), duck(folder), images.IMAGE_REGISTER_SQL)
    t, files = Tables(spark, folder), images.file_registry(spark, root).read()
    assert files.count() == files.select("file_id").distinct().count() == images.crawled_images(t.raw_content, t.raw_account).count()
    assert files.agg(F.min("file_id")).first()[0] > images.last_stored_image(t.content, t.platform_account, t.influencer)
    ids = {r.access_key: r.file_id for r in files.collect()}
    owners = {r.owner_id: r.file_id for r in found.where("owner_kind = 'content'").collect()}
    content = VersionedTable(spark, f"{root}/content").read()
    before = {r.content_id: r.thumbnail_id for r in t.content.collect()}
    assert {r.content_id: r.thumbnail_id for r in content.collect()} == before | owners
    # New files get ids of their own, and the others keep theirs.
    images.file_registry(spark, root).register(spark.createDataFrame([("new",), (next(iter(ids)),)], "access_key string"))
    jobs.image_register(spark, folder, root)
    again = {r.access_key: r.file_id for r in images.file_registry(spark, root).read().collect()}
    assert again.pop("new") > max(ids.values()) and again == ids


def test_patches_are_applied(spark, tmp_path):
    folder, root = data_dir("sf0.001"), str(tmp_path)
    stale = Tables(spark, folder).content.withColumn("description", F.lit("old"))
    before = dict.fromkeys((r.content_id for r in stale.collect()), "old")
    VersionedTable(spark, f"{root}/content").replace(stale)
    patch = {r.content_id: r.new_description for r in jobs.content_patch(spark, folder, root=root).collect()}
    content = VersionedTable(spark, f"{root}/content").read()
    assert patch and {r.content_id: r.description for r in content.collect()} == before | patch
    assert jobs.content_patch(spark, folder, root=root).count() == 0
    listed = jobs.account_image_patch(spark, folder, root=root)
    files = {r.access_key: r.file_id for r in images.file_registry(spark, root).read().collect()}
    accounts = {r.platform_account_id: r.account_profile_image_id for r in VersionedTable(spark, f"{root}/platform_account").read().collect()}
    assert listed.count() and all(accounts[r.platform_account_id] == files[r.access_key] for r in listed.collect())
    assert spark_rows(VersionedTable(spark, f"{root}/content").read()) == spark_rows(content)
