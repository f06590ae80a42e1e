"""Classifiers for the study table. MLlib estimators where MLlib has the
method; distributed custom fits (histogram boosting, Gaussian naive Bayes,
blocked nearest neighbours, random-feature SVM) where it does not."""
