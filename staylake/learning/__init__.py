"""Imputation, scoring, segmentation and matching models for listings."""
