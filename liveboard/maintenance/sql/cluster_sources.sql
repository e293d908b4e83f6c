SELECT * FROM $source_manifest
