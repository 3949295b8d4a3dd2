"""Machine learning components: preprocessing stages, classifiers, hazard models and feature attributions."""
