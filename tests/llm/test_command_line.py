from riskframe import __main__ as command_line
from riskframe.llm.__main__ import PLANS
from riskframe.llm.token_shards import read_documents


def test_passes_cli_options_to_plan(spark, tiny_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    options = ["--output-dir", str(tmp_path), "--end-id", "50256"]
    assert command_line.main(["token_shard_export", tiny_dir, *options], PLANS) == 0
    assert "ids_crc32" in capsys.readouterr().out
    assert read_documents(spark, str(tmp_path)).first().ids[-4:] == (50256).to_bytes(
        4, "little"
    )
