"""Where jobs keep their tables."""

from __future__ import annotations

import os

from rebound.plans.warehouse import source_store, warehouse_root


def test_store_per_source_folder(spark, scratch_dir):
    a = source_store(spark, "s3a://bucket/shop/2027-01-09")
    here = os.getcwd()
    try:
        os.chdir(scratch_dir)
        b = source_store(spark, "s3a://bucket/shop/2027-01-09/")
    finally:
        os.chdir(here)
    assert a.root == b.root
    assert a.root.startswith(warehouse_root(spark) + "/2027-01-09-")
    assert source_store(spark, "s3a://bucket/shop/2027-01-10").root != a.root


def test_local_paths_are_made_absolute(spark, scratch_dir):
    here = os.getcwd()
    try:
        os.chdir(scratch_dir)
        relative = source_store(spark, "shop")
    finally:
        os.chdir(here)
    assert relative.root == source_store(spark, os.path.join(scratch_dir, "shop")).root
