"""Jobs that turn a raw document table into training data: toxicity scoring,
near-duplicate and repeated-passage removal, benchmark decontamination, licence
detection, fingerprints, token counts and source mixing."""
