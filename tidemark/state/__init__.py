"""The sync's own state: watermark versions and run manifests."""

from tidemark.state.watermarks import WATERMARK_SCHEMA, WatermarkStore, latest_watermarks
from tidemark.state.manifests import MANIFEST_SCHEMA, ManifestEntry, ManifestStore

__all__ = ["WATERMARK_SCHEMA", "WatermarkStore", "latest_watermarks", "MANIFEST_SCHEMA",
           "ManifestEntry", "ManifestStore"]
