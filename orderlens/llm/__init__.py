"""Text and embedding preparation for language-model training data.

Each module holds one operator as a function over DataFrames, plus a thin
``*_report`` function of ``(spark, folder)`` that applies it to a whole table.
"""
