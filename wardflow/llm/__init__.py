"""Preparation of text, page and vector tables as training data for language models.

Each module holds one operator with a general ``DataFrame -> DataFrame``
interface and one ready-to-run job of ``(spark, root)``, where ``root`` is the
folder of the input tables. The operators read only the columns that they
name, so further columns of any name do no harm."""
