"""Jobs for scoring with saved networks, resuming training and running end-to-end experiments."""
