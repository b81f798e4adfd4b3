"""Preparing text corpora for training: filters, de-duplication, decontamination, packing."""
