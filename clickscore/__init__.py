"""clickscore: purchase-propensity features and scoring on Spark.

From user profiles, a click log and purchase labels the package builds one
feature row per user (profile attributes, activity statistics, pooled token
embeddings and principal components of token counts), evaluates a boosted
tree model by stratified cross-validation and exact ROC AUC, and writes a
purchase probability for every user to score.

Sub-packages:

* ``sources``   - reading the raw tables under declared schemas, stores.
* ``functions`` - column expressions (event-time parsing, label tokens).
* ``operators`` - the per-user feature blocks, PCA, embeddings, evaluation.
* ``plans``     - feature-table assembly, cross-validation and scoring runs.
* ``streaming`` - the same per-user aggregates maintained over a stream.
"""

__version__ = "0.1.0"
