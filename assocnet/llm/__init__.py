"""Operations for preparing large text corpora for language-model training.

Every operator takes DataFrames of documents and returns DataFrames; the
module of an operator also holds its query over a folder of tables, a
function of `(spark, folder)`.
"""
