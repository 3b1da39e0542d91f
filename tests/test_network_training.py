"""A trained network classifies its training rows, through the same code that scores stored networks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cormorant.operators.network import argmax, logits_column, network_from_table
from cormorant.operators.network_training import gradients, starting_weights, train_classifier
from cormorant.plans.inference import feature_rows, largest_of_first_ten, train_mlp_classifier


def test_gradients_equal_differences_of_the_loss():
    rng = np.random.default_rng(1)
    features, labels, weights = rng.normal(size=(9, 5)), rng.integers(0, 3, 9), starting_weights((5, 4, 3), 2)

    def loss() -> float:
        hidden = np.maximum(features @ weights[0][:, :-1].T + weights[0][:, -1], 0)
        outputs = hidden @ weights[1][:, :-1].T + weights[1][:, -1]
        return float(np.mean(np.log(np.exp(outputs).sum(1)) - outputs[np.arange(9), labels]))

    found = gradients(weights, features, labels)
    for layer, gradient in zip(weights, found):
        for place in np.ndindex(layer.shape):
            before, layer[place] = layer[place], layer[place] + 1e-5
            above = loss()
            layer[place] = before - 1e-5
            below = loss()
            layer[place] = before
            assert abs((above - below) / 2e-5 - gradient[place]) < 1e-6


def test_trained_network_predicts_the_labels(spark, sf001):
    table = train_mlp_classifier(spark, sf001).withColumn("model_id", F.lit(1))
    assert table.groupBy("layer").count().sort("layer").collect() == [(1, 64), (2, 64), (3, 10)]
    layers = network_from_table(table, 1, 128)
    rows = largest_of_first_ten(feature_rows(spark, sf001))
    right = rows.select(F.avg((argmax(logits_column(F.col("features"), layers)) == F.col("label")).cast("int"))).first()[0]
    assert right >= 0.9


def test_no_rows_leave_the_starting_weights(spark):
    weights = train_classifier(spark.createDataFrame([], "features array<double>, label int"), (3, 2), rounds=1)
    assert np.array_equal(weights[0], starting_weights((3, 2), 7)[0])
